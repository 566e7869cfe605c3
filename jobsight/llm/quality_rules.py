"""Quality rules as a ledger: measure each text once, decide as often as needed.

``rule_ledger`` stores what was measured and one failure bit per rule. A policy is a named,
versioned choice of rules, so changing one, or asking what a rule costs, reads the stored bits
and never the texts. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


#: Failure conditions by name. A rule's place gives its bit; add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "upper_case": "100 * n_upper > 50 * word_chars",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper"]


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules; a text that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text has."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _repeat_words(grams: str) -> Column:
    """Words covered by the three-word windows whose hash occurs twice or more in ``grams``."""
    places = F.array_sort(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))

    def repeats(sorted_places: Column) -> Column:
        same = lambda place, i: F.get(sorted_places, i)["gram"].eqNullSafe(place["gram"])
        marked = F.transform(
            sorted_places, lambda place, i: F.when((same(place, i - 1) & (i > 0)) | same(place, i + 1), place["at"])
        )
        return F.sort_array(F.array_compact(marked))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda place, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - place, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    # A transform over one element names a value, so that it is computed once.
    once = F.transform(F.transform(F.array(places), repeats), covered)
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("bigint")).otherwise(once[0])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the measurements of each text; see ``rule_ledger``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", "[\t\n\x0b\x0c\r ]+"), ""))
    after = lambda i, n: F.get(F.col("words"), i + n)
    grams = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.xxhash64(word, after(i, 1), after(i, 2))
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    rows = rows.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("text") - _removed(F.col("text"), SPACES)).cast("bigint").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).alias("n_symbols"),
        _removed(F.col("text"), LETTERS).alias("n_upper"),
        lines.alias("lines"),
        grams.alias("grams"),
    )
    n_lines = F.size("lines").cast("bigint")
    return rows.withColumns(
        {
            "n_lines": n_lines,
            "n_dup_lines": n_lines - F.size(F.array_distinct("lines")),
            "n_repeat_words": _repeat_words("grams"),
        }
    ).select("doc_id", *MEASURES)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every row of ``docs``.

    Columns (bigint): ``doc_id``; ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``, characters of ``#*$%&|<>``; ``n_lines``, lines that hold a word;
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words in three-word
    windows found twice or more; ``n_upper``, letters A to Z; and ``failed``, with a bit for
    each of ``RULES``.

    Null and blank texts measure zero and fail ``few_words``. Repeated rows and null ids are
    kept as they are, an empty table gives an empty table, and other columns are ignored.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("bigint") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failed", failed)


def passes(policy: Policy, failed: str | Column = "failed") -> Column:
    """Whether the failure bits satisfy a policy."""
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(policy.mask) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: one row per rule, from the ledger alone.

    ``n_failed`` rows fail the rule; ``n_only`` of them fail no other rule of the policy and
    would be kept without it.
    """
    counts = ledger.groupBy(F.col("failed").bitwiseAND(policy.mask).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("bigint").alias("bit")) for r in policy.rules))
    each = counts.select("bits", "count", F.explode(rules).alias("r")).select("bits", "count", "r.*")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (
        each.groupBy("rule")
        .agg(total(hit).alias("n_failed"), total(F.col("bits") == F.col("bit")).alias("n_only"))
        .orderBy("rule")
    )
