"""Quality rules applied as a short-circuit cascade, in Spark expressions only.

`text_statistics` measures each text once. `order_rules` estimates on a small
sample what share of rows each rule rejects and how long it takes, and puts
the rule with the most rejections per second first. `passes` chains the rules
in one CASE expression, so a row that one rule rejects is spared all later
ones. The order changes the cost, never the verdict.

Null and empty texts have no words and fail the base rule. Repeated rows are
judged alike, an empty table gives an empty result, and other columns of the
input pass through `keep_good_documents` whatever their names.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rows on which the rules' cost and selectivity are estimated, at most.
SAMPLE_ROWS = 500


def _count(text: Column, chars: str) -> Column:
    """How often any of `chars` occurs in `text`."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a column for each measure of the texts, named with a leading `_`:

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier line) and n_repeat_words
    (words inside a three-word window that occurs again in the text).
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: F.translate(x, SPACES, "") != "")
    # A window's hash and, in the lowest bits, its place: once sorted, equal windows are neighbours.
    bits = F.coalesce(F.ceil(F.log2(F.size("_words") + F.lit(1))).cast("int"), F.lit(0))
    placed = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda x, i: F.call_function(
            "shiftleft", F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")
        )
        + i,
    )

    def window(x: Column) -> Column:
        return F.call_function("shiftright", x, F.col("_bits"))

    def place(x: Column) -> Column:
        return x - F.call_function("shiftleft", window(x), F.col("_bits"))

    repeated = F.filter(
        "_windows",
        lambda x, i: window(x).eqNullSafe(window(F.get("_windows", i - 1)))
        | window(x).eqNullSafe(window(F.get("_windows", i + 1))),
    )
    measured = (
        docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
        .withColumn("_words", F.array_remove(F.split(F.translate("_text", SPACES, " " * len(SPACES)), " "), ""))
        .withColumns({"_lines": lines, "_bits": bits})
        .withColumn("_windows", F.sort_array(placed))
        .withColumn("_repeats", repeated)
    )
    covered = F.array_distinct(F.flatten(F.transform("_repeats", lambda x: F.sequence(place(x), place(x) + 2))))
    return measured.select(
        *docs.columns,
        F.size("_words").cast("long").alias("_n_words"),
        (F.length("_text") - _count(F.col("_text"), SPACES)).cast("long").alias("_word_chars"),
        _count(F.col("_text"), SYMBOLS).alias("_n_symbols"),
        F.size("_lines").cast("long").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_n_dup_lines"),
        F.size(covered).cast("long").alias("_n_repeat_words"),
    )


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    n = F.col("_n_words")
    return (n < 50) | (100 * F.col("_n_repeat_words") > 50 * n)


def default_rules(text: str = "text") -> dict[str, Column]:
    """Each rule by name; its condition holds for texts to reject."""
    n, chars = F.col("_n_words"), F.col("_word_chars")
    return {
        "word_length": (chars < 2 * n) | (chars > 15 * n),
        "symbols": 10 * F.col("_n_symbols") > n,
        "repeated_lines": 2 * F.col("_n_dup_lines") > F.col("_n_lines"),
        "repeated_words": 10 * F.col("_n_repeat_words") > 3 * n,
        "exclamations": 10 * (F.length(text) - F.length(F.replace(F.col(text), F.lit("!"), F.lit("")))) > 3 * n,
        "capitals": 2 * _count(F.col(text), CAPITALS) > chars,
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejected share of `sample` per second of evaluation, best first.

    `sample` should be small and cached. Without rows the given order stays.
    """
    shares = sample.agg(*(F.avg(F.coalesce(c, F.lit(False)).cast("int")).alias(k) for k, c in rules.items())).first()
    cost = {}
    for name, condition in rules.items():
        probe = sample.agg(F.count_if(condition))
        probe.collect()
        began = time.perf_counter()
        probe.collect()
        cost[name] = time.perf_counter() - began
    return sorted(rules, key=lambda k: -(shares[k] or 0) / cost[k])


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """True where no rule rejects; later rules are not evaluated after a rejection."""
    chain = F.when(F.coalesce(rules[order[0]], F.lit(False)), False)
    for name in order[1:]:
        chain = chain.when(F.coalesce(rules[name], F.lit(False)), False)
    return chain.otherwise(True)


def judged(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`docs` with the measures, `_base_failed` and the verdict `_kept`.

    The sample that orders the rules comes from the first rows, so that it
    costs the same for any size of `docs`.
    """
    measured = text_statistics(docs, text).withColumn("_base_failed", base_failed())
    rules = default_rules(text)
    texts = docs.select(F.col(text).cast("string").alias(text))
    sample = text_statistics(docs.sparkSession.createDataFrame(texts.take(sample_rows), texts.schema), text).persist()
    try:
        order = order_rules(sample, rules)
    finally:
        sample.unpersist()
    return measured.withColumn("_kept", F.when(F.col("_base_failed"), False).otherwise(passes(rules, order)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, the text's measures, base_failed and kept for every document."""
    out = judged(docs.select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return out.select(
        "doc_id", *(F.col(f"_{n}").alias(n) for n in names), F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    rows = docs.select(F.col("text").alias("text"), F.struct(*docs.columns).alias("_row"))
    # The row number is always 0 or more. It keeps the optimizer from moving the
    # filter below the measures, where it would compute each of them many times.
    verdict = F.col("_kept") & (F.monotonically_increasing_id() >= 0)
    return judged(rows).select("_row", verdict.alias("_kept")).where("_kept").select("_row.*")
