"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
END = ""

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(LOWER))


def ngrams(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def unigram_scores(train_texts, texts):
    """Yield each text's token count, in-vocabulary token count and add-half unigram score."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), END]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*tokenize_lowercase(text), END]]
        yield len(freqs), sum(map(bool, freqs)), sum(
            math.log10((freq + 0.5) / smoothed_total) for freq in freqs
        )


def ngram_scores(train_texts, texts, order, weight, quantise=float):
    """Yield each text's interpolated log10 probability, using a dictionary of n-gram counts."""

    def iter_suffix_ngrams(text):
        tokens = [END, *tokenize_lowercase(text), END]
        for pos in range(1, len(tokens)):
            sizes = range(1, min(order, pos + 1) + 1)
            yield [tuple(tokens[pos + 1 - size : pos + 1]) for size in sizes]

    counts = Counter(
        gram
        for text in train_texts
        for grams in iter_suffix_ngrams(text)
        for gram in grams
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    for text in texts:
        log_prob = 0.0
        for unigram, *higher_order_grams in iter_suffix_ngrams(text):
            prob = min(1, (quantise(counts[unigram]) + 0.5) / smoothed_total)
            for gram in higher_order_grams:
                if counts[gram[:-1]]:
                    conditional_prob = quantise(counts[gram]) / quantise(
                        counts[gram[:-1]]
                    )
                    prob = weight * conditional_prob + (1 - weight) * prob
            log_prob += math.log10(prob)
        yield log_prob


def quality_counts(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, size):
    tokens = tokenize_lowercase(text)
    return set(ngrams(tokens, min(size, len(tokens)))) if tokens else set()


def duplicate_groups(texts, size, threshold):
    """Group an id-to-text mapping into connected components by Jaccard similarity.

    Each returned row holds the id, the shingle count, the group's minimum id, and whether
    the document has that minimum id.
    """
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    pair_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    for (a, b), overlap in pair_counts.items():
        if overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    ]


def smith_waterman_score(first, second, match, mismatch, gap):
    """Return the best Smith-Waterman score using the full dynamic programming table."""
    table = defaultdict(int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            diagonal_score = table[i - 1, j - 1] + (match if a == b else mismatch)
            table[i, j] = max(
                0, diagonal_score, table[i - 1, j] + gap, table[i, j - 1] + gap
            )
    return max(table.values(), default=0)


def personal_spans(text):
    """Return `(kind, start, end)` for each valid PII match, sorted by start, then pattern order."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(
                len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if kind == "card":
            luhn_doubled_sum = sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return (
                12 <= len(digits) <= 19
                and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
