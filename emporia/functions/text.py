"""Product-name tokenizer used by keyword search.

Text is lower-cased and scanned from the left. At each position the first
alternative that matches is taken: a custom dictionary word (longest first),
one Han character, or a run of ASCII letters and digits; anything else is
skipped. The dictionary is a table, so its pattern is built by Spark as a
scalar subquery and evaluated once per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alternatives tried after the dictionary words, in this order.
HAN_CHARACTER = r"\p{IsHan}"
LETTER_DIGIT_RUN = "[a-z0-9]+"

_REGEX_SPECIAL = r"([\\^$.|?*+()\[\]{}])"
_EDGE_SPACE = r"^[\s\x{3000}]+|[\s\x{3000}]+$"


def clean_dictionary(dictionary: DataFrame, word_col: str = "word") -> DataFrame:
    """Dictionary words trimmed of white space and lower-cased; empty words and repeats removed."""
    word = F.lower(F.regexp_replace(F.col(word_col), _EDGE_SPACE, ""))
    return dictionary.select(word.alias("word")).where(F.col("word") != "").distinct()


def dictionary_pattern(dictionary: DataFrame, word_col: str = "word") -> Column:
    """The tokenizer's regular expression as a scalar-subquery Column."""
    words = clean_dictionary(dictionary, word_col)
    escaped = F.regexp_replace(F.col("word"), _REGEX_SPECIAL, r"\\$1")
    ordered = F.sort_array(F.collect_set(F.struct((-F.length("word")).alias("neg_len"),
                                                  F.col("word").alias("w"), escaped.alias("esc"))))
    alternatives = F.concat(F.transform(ordered, lambda x: x["esc"]),
                            F.array(F.lit(HAN_CHARACTER), F.lit(LETTER_DIGIT_RUN)))
    return words.agg(F.concat_ws("|", alternatives).alias("pattern")).scalar()


def tokenize(text: Column, pattern: Column) -> Column:
    """Tokens of ``text`` in order of appearance, repeats kept; null text gives an empty list."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), pattern, F.lit(0)), F.array().cast("array<string>"))
