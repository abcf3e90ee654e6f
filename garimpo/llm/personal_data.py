"""Detect personally identifiable information (PII) with regex rules and learned context patterns.

The rules detect email addresses, IP addresses, card numbers and international phone numbers.
Their matches seed Snowball-style bootstrapping (Agichtein and Gravano, 2000). Every identifier-like
string in the corpus is an instance, its surrounding words are patterns, and the two form a
bipartite graph. A pattern is accepted when nearly all its instances are of one kind. That label
then propagates to its other instances, which in turn provide evidence for further patterns. For
example, `call me on +1 555 010 0199` helps detect the phone number in `call me on 0199-4455`.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from garimpo.functions.expressions import let, pushdown_barrier
from garimpo.llm.corpus import ROW_KEY, keyed_rows, keyed_texts
from garimpo.llm.spans import mask_spans, find_regex_matches
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.sources.workspace import materialize


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return let(_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(9, 15)


@dataclass(frozen=True)
class DetectionRule:
    """A regex `pattern` validated by `check`. Texts without the substring `sign` are skipped."""

    pattern: str
    check: Callable[[Column], Column] = isnotnull
    sign: str = ""


# Possessive quantifiers and lookbehinds keep matching linear-time without changing the results.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
RULES = {
    "email": DetectionRule(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
    ),
    "ip": DetectionRule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": DetectionRule(r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": DetectionRule(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, sign="+"),
}

# An instance is a sequence of letters, digits and separators containing a digit or an @ sign.
# Digit groups may also be separated by a space or parentheses, unless one group is long enough
# or has enough dots to be an identifier on its own.
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_DIGIT_GROUP_BEFORE = r"(?<=[0-9])(?<![0-9]{12})(?<!\.[0-9]{1,3})"
_DIGIT_GROUP_AFTER = r"(?=[0-9]{1,11}+(?!\.?[0-9]))"
_INSTANCE_SEPARATOR = (
    rf"(?:[._%+/-]++|@|{_DIGIT_GROUP_BEFORE}(?:\) ?| ?\(| ){_DIGIT_GROUP_AFTER})"
)
_INSTANCE_START = (
    r"(?<![\p{L}\p{N}._%+/-])(?:\+|\((?=[0-9]++\)))?(?=[\p{L}._%+/-]*+[\p{N}@])"
)
_INSTANCE = (
    f"{_INSTANCE_START}{_ALPHANUMERIC}++(?:{_INSTANCE_SEPARATOR}{_ALPHANUMERIC}++)*+"
)
_CONTEXT_CHARACTERS = 48
_WORD = r"\p{L}++"
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int, kind: string>>)"


@dataclass(frozen=True)
class BootstrapOptions:
    """Thresholds and limits for bootstrapping.

    A pattern's confidence is the summed confidence of its instances of one kind, divided by the
    sum of its distinct instance count and `doubt`, a smoothing term that penalizes low support.
    Patterns and instances must reach `min_confidence`. Confidence decays with each iteration,
    which limits semantic drift. Bootstrapping stops when an iteration finds no new instances or
    after `max_steps`. Instances must have at least `min_length` characters.
    """

    min_confidence: float = 0.8
    doubt: float = 1.0
    max_steps: int = 4
    min_length: int = 6


def rule_spans(text: Column) -> Column:
    """Return `RULES` matches (`start`, `end`, `kind`, `value`) sorted by start, then rule order."""

    def apply_rule(kind: str, rule: DetectionRule) -> Column:
        prefiltered_text = when(text.contains(rule.sign), text).otherwise("")
        valid_matches = F.filter(
            find_regex_matches(prefiltered_text, rule.pattern),
            lambda m: rule.check(m.value),
        )
        return transform(
            valid_matches, lambda m: struct(m.start, m.end, lit(kind), m.value)
        )

    spans = concat(*(apply_rule(kind, rule) for kind, rule in RULES.items()))
    return _sort_spans(
        spans.cast("array<struct<start: int, end: int, kind: string, value: string>>")
    )


def find_spans(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    search: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Return each row's `doc_id`, `base_spans` (rule matches) and `spans` (including learned ones).

    A span has `start`, `end` and `kind`. `seeds` optionally supplies known entities of any kind in
    `value` and `kind` columns. The full text is scanned; null or empty text has no spans. Spans
    with the same start are sorted in rule order. Duplicate rows get the same spans and add no
    evidence, since instances are deduplicated. Null IDs are kept and extra columns are ignored.
    """
    annotated = _with_spans(documents, seeds, search)
    return annotated.select("row.doc_id", "base_spans", "spans")


def redact(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    search: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Replace each span that `find_spans` detects in `text` with a `[KIND]` placeholder.

    All rows and columns are preserved. Null text and text without spans are unchanged.
    """
    masked_text = mask_spans(col("row.text"), col("spans"))
    annotated = _with_spans(documents, seeds, search)
    return annotated.select(
        col("row").withField("text", masked_text).alias("row")
    ).select("row.*")


def discover_instances(
    mentions: DataFrame, seeds: DataFrame, search: BootstrapOptions
) -> Lookup:
    """Propagate seed labels and return `instance`, `kind` and `confidence`, seeds included.

    `mentions` must have `instance` and `patterns` columns; `seeds` must have `instance` and `kind`.
    """
    edges = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    edges = materialize(edges, "pattern-graph")
    labels = Lookup.of(_most_confident(seeds.withColumn("confidence", lit(1.0))))
    for _ in range(search.max_steps):
        votes = join_lookup(edges, labels, ["instance"]).groupBy("pattern", "kind")
        votes = votes.agg(
            F.sum("confidence").alias("support"), count("*").alias("instances")
        )
        patterns = votes.groupBy("pattern").agg(
            F.max(struct("support", "kind")).kind.alias("kind"),
            F.round(F.max("support") / (F.sum("instances") + search.doubt), 9).alias(
                "confidence"
            ),
        )
        accepted_patterns = patterns.filter(col("confidence") >= search.min_confidence)
        candidates = join_lookup(edges, accepted_patterns, ["pattern"], "inner").drop(
            "pattern"
        )
        previous_labels = labels
        labels = Lookup.of(_most_confident(labels.table.unionByName(candidates)))
        if labels.size == previous_labels.size:
            break
    return labels


def _with_spans(
    documents: DataFrame, seeds: DataFrame | None, search: BootstrapOptions
) -> DataFrame:
    """Return `keyed_rows` with `base_spans` and `spans` added, scanning each text once."""
    text = col("text")
    findings = struct(
        rule_spans(text).alias("ruled"),
        _extract_mentions(text, search).alias("mentions"),
    )
    scanned = keyed_texts(documents).filter(text.rlike(r"[\p{N}@]"))
    scanned = scanned.select(*ROW_KEY, pushdown_barrier(findings).alias("findings"))
    scanned = materialize(scanned.select(*ROW_KEY, "findings.*"), "findings")

    entities = scanned.select(inline("ruled")).select("value", "kind")
    if seeds is not None:
        entities = entities.union(seeds.select("value", "kind").dropna())
    mentions = scanned.select(*ROW_KEY, inline("mentions"))
    labels = discover_instances(
        mentions, entities.select(_normalize_instance(col("value")), "kind"), search
    )

    span = struct("start", "end", "kind").alias("span")
    rule_matches = scanned.select(*ROW_KEY, inline("ruled")).withColumn(
        "by_rule", lit(True)
    )
    learned_matches = join_lookup(mentions, labels, ["instance"], "inner").withColumn(
        "by_rule", lit(False)
    )
    matches = rule_matches.select(*ROW_KEY, span, "by_rule").union(
        learned_matches.select(*ROW_KEY, span, "by_rule")
    )
    # Drop learned spans that are already covered by a rule-based span.
    running_window = Window.partitionBy(*ROW_KEY).orderBy("span.start")
    max_rule_end = F.max(when(col("by_rule"), col("span.end")).otherwise(0)).over(
        running_window
    )
    matches = (
        matches.distinct()
        .withColumn("covered", max_rule_end)
        .filter("by_rule OR span.end > covered")
    )
    spans_per_text = matches.groupBy(ROW_KEY).agg(
        _sort_spans(collect_list(when(col("by_rule"), col("span")))).alias(
            "base_spans"
        ),
        _sort_spans(collect_list("span")).alias("spans"),
    )
    spans_or_empty = {
        name: coalesce(name, expr(_EMPTY_SPANS_SQL)) for name in ("base_spans", "spans")
    }
    return join_lookup(keyed_rows(documents), spans_per_text, ROW_KEY).withColumns(
        spans_or_empty
    )


def _normalize_instance(value: Column) -> Column:
    return lower(value).alias("instance")


def _extract_mentions(text: Column, search: BootstrapOptions) -> Column:
    """Extract identifier-like strings as structs of `instance`, `start`, `end` and `patterns`."""
    candidates = find_regex_matches(text, _INSTANCE, _CONTEXT_CHARACTERS)
    return transform(
        F.filter(candidates, lambda match: length(match.value) >= search.min_length),
        lambda match: struct(
            _normalize_instance(match.value),
            match.start.alias("start"),
            match.end.alias("end"),
            _context_patterns(match).alias("patterns"),
        ),
    )


def _context_patterns(match: Column) -> Column:
    """Build context patterns from a mention's surrounding words and its shape or family.

    A single word before or after the instance is weak evidence, so it is paired with the exact
    shape. Two words, either both before it or one on each side, match any instance of its family.
    """
    shape = regexp_replace(regexp_replace(match.value, r"\p{L}++", "a"), r"\p{N}", "9")
    family = (
        when(match.value.contains("@"), "<address>")
        .when(match.value.rlike(r"\p{L}"), "<code>")
        .otherwise("<number>")
    )

    def build_patterns(tokens: Column) -> Column:
        prev_word, second_prev_word = (
            try_element_at(tokens, lit(-offset)) for offset in (1, 2)
        )
        next_word = nullif(regexp_extract(lower(match.after), _WORD, 0), lit(""))
        contexts = [(prev_word, shape), (shape, next_word)]
        contexts += [
            (second_prev_word, prev_word, family),
            (prev_word, family, next_word),
        ]
        patterns = (
            concat(*(concat(part, lit(" ")) for part in context))
            for context in contexts
        )
        return array_compact(array(*patterns))

    return let(regexp_extract_all(lower(match.before), lit(_WORD), 0), build_patterns)


def _most_confident(candidates: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return candidates.groupBy("instance").agg(best).select("instance", "best.*")


def _sort_spans(spans: Column) -> Column:
    """Sort by start, then in rule order with other kinds last, then by end."""
    kinds = lit(list(RULES))

    def with_rank(span: Column) -> Column:
        rank = array_position(array_append(kinds, span.kind), span.kind)
        return struct(span.start, rank, span.alias("span"))

    return sort_array(transform(spans, with_rank))["span"]
