"""Extract skills from job descriptions by exact token, whole-word phrase or substring match."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    lit,
    lower,
    sort_array,
    split,
    when,
)

from garimpo.functions.expressions import let
from garimpo.vocabulary import SKILLS

DESCRIPTION_COLUMN = "descricao_vaga"


def skill_words(skill: str) -> list[str]:
    """Split a camelCase skill name into lowercase words: "powerBi" becomes "power" and "bi"."""
    return [word.lower() for word in re.split(r"(?<=.)(?=[A-Z])", skill)]


def tokens(text: Column | str = DESCRIPTION_COLUMN) -> Column:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    return split(text, r"\s+")


def skill_tokens(
    text: Column | str = DESCRIPTION_COLUMN, skills: Sequence[str] = SKILLS
) -> Column:
    """Return the sorted tokens that exactly match a skill, including duplicates.

    Null text yields an empty array.
    """
    all_tokens = tokens(coalesce(text, lit("")))
    return sort_array(F.filter(all_tokens, lambda token: token.isin(*skills)))


def skill_set(
    text: Column | str = DESCRIPTION_COLUMN, skills: Sequence[str] = SKILLS
) -> Column:
    """Return a posting's distinct skills by deduplicating `skill_tokens`."""
    return array_distinct(skill_tokens(text, skills))


def skill_mentions(
    text: Column | str = DESCRIPTION_COLUMN, skills: Sequence[str] = SKILLS
) -> Column:
    """Return skills found as case-insensitive substrings (sql in "MySQL"), in vocabulary order."""
    return let(
        lower(text),
        lambda lowered: F.filter(
            lit(list(skills)), lambda s: lowered.contains(lower(s))
        ),
    )


def skill_phrases(
    text: Column | str = DESCRIPTION_COLUMN, skills: Sequence[str] = SKILLS
) -> Column:
    """Return skills found as case-insensitive whole words, such as "Power BI" or "(aws)"."""

    def match_phrase(lowered: Column, skill: str) -> Column:
        first, *rest = map(re.escape, skill_words(skill))
        suffix = "".join(f"[ -]?{word}" for word in rest)
        # Start the pattern with a literal so the regex engine can skip ahead to candidate matches.
        return when(
            lowered.rlike(f"{first}(?<![a-z0-9]{first}){suffix}(?![a-z0-9])"), skill
        )

    return let(
        lower(text),
        lambda lowered: array_compact(
            array(*(match_phrase(lowered, s) for s in skills))
        ),
    )
