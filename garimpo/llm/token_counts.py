"""Count unigram tokenizer tokens without materialising them.

A unigram tokenizer segments a text into the pieces with the highest total score. An Aho-Corasick
automaton finds all pieces that end at each position, and the Viterbi recursion keeps only the
best score and its token count per position. No lattice or backtracking is needed.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, try_divide
from sentencepiece import SentencePieceProcessor

from garimpo.llm.arrays import (
    as_binary,
    as_strings,
    raw_bytes,
    segment_sums,
    iter_array_slices,
)
from garimpo.llm.corpus import sanitize_text
from garimpo.llm.words import WordCache

# The vocabulary's space symbol, and the unknown-character penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces of a unigram tokenizer and their scores.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte; otherwise
    consecutive unknown characters count as one token. `normaliser` is a serialised SentencePiece
    model that supplies the normalisation rules. Without it, normalisation only prepends a space.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load non-special pieces, scores and normalisation rules from a `.model` of any type."""
        model = Path(path).read_bytes()
        sp = SentencePieceProcessor(model_proto=model)
        special_checks = sp.is_unknown, sp.is_control, sp.is_unused, sp.is_byte
        ids = range(sp.get_piece_size())
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {sp.id_to_piece(i): sp.get_score(i) for i in regular_ids}
        return cls(scores, any(map(sp.is_byte, ids)), model)

    @property
    def keeps_words_apart(self) -> bool:
        """True if no token (a piece or a run of unknown characters) can cross a word boundary."""
        spans_words = any(
            re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in self.scores
        )
        return not spans_words and (self.byte_fallback or SPACE_MARK in self.scores)


class PieceCounter:
    """Count-only Viterbi search over a unigram vocabulary."""

    def __init__(self, vocabulary: UnigramVocabulary):
        if not vocabulary.scores:
            raise ValueError("the vocabulary is empty")
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(
                piece.replace(SPACE_MARK, " "), (len(piece), score)
            )
        self._automaton.make_automaton()
        self._characters = {
            piece for piece in self._automaton.keys() if len(piece) == 1
        }
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback

    def count(self, text: str) -> int:
        """Count the tokens in the highest-scoring segmentation of a normalised text.

        Matches with the same end position arrive longest first, and only a strictly higher score
        replaces a path. Ties therefore go to the longer final piece, matching the tokenizers.
        """
        best = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        matches = self._automaton.iter(text)
        unknown_end = -1
        if not self._characters.issuperset(text):
            unknown = [
                (i, (1, None)) for i, c in enumerate(text) if c not in self._characters
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])
        for last, (length, score) in matches:
            end = last + 1
            if score is not None:
                if (path_score := best[end - length] + score) > best[end]:
                    best[end], counts[end] = path_score, counts[end - length] + 1
            elif (path_score := best[last] + self._unknown_score) > best[end]:
                n_tokens = (
                    len(text[last].encode())
                    if self._byte_fallback
                    else unknown_end != last
                )
                best[end], counts[end], unknown_end = (
                    path_score,
                    counts[last] + n_tokens,
                    end,
                )
        return counts[-1]

    def count_each(self, texts: pa.Array) -> pa.Array:
        """Apply `count` to each text in an Arrow array."""
        return pa.array([self.count(text) for text in as_strings(texts)], pa.int32())


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full text excluding special tokens.

    Null and empty texts have 0 tokens. All rows and other columns are preserved, with no shuffle.
    Unless tokens can cross word boundaries, each task segments every distinct word only once.
    """
    by_word = vocabulary.keeps_words_apart
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = UnigramVocabulary(**vocab_broadcast.value)
        sp = (
            SentencePieceProcessor(model_proto=vocab.normaliser)
            if vocab.normaliser
            else None
        )
        cached_count = WordCache(PieceCounter(vocab).count_each)
        for texts in batches:
            for chunk in iter_array_slices(texts, _SLICE_BYTES):
                words, offsets = _words(_normalize_texts(texts[chunk], sp), by_word)
                yield pa.array(segment_sums(cached_count(words).to_numpy(), offsets))

    return documents.withColumn("n_tokens", count_pieces(sanitize_text()))


def token_totals(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `count_tokens` output into documents, tokens and UTF-8 bytes per token by group."""
    total_tokens = F.sum("n_tokens")
    total_bytes = F.sum(octet_length("text"))
    return counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("documents"),
        total_tokens.alias("tokens"),
        try_divide(total_bytes, total_tokens).alias("bytes_per_token"),
    )


def _normalize_texts(texts: pa.Array, sp: SentencePieceProcessor | None) -> pa.Array:
    normalize = (lambda text: text and f" {text}") if sp is None else sp.normalize
    normalized = pa.array([normalize(text) for text in texts.to_pylist()], pa.string())
    return pc.replace_substring(normalized, SPACE_MARK, " ")


def _words(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Return segments and per-text offsets, splitting before each run of spaces if `by_word`."""
    data, text_offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return as_binary(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
