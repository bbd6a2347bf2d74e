"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger holds the measurements
and one integer whose bits say which rules failed, so that any policy, a mask
of rules that reject, is applied later by a bitwise AND, and the effect of
dropping a rule from a policy is a count over the ledger, without reading the
texts again.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of other characters than space and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

#: Rule names in bit order, each with the condition under which a document fails it.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines > 2 and 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 15 * n_words",
    "upper_case": "2 * n_upper > word_chars and n_words >= 10",
}
#: Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def _repeat_words() -> Column:
    """Words in three-word windows that occur twice or more in ``words``.

    Each window's hash is packed with its place into one number, so that sorting
    brings equal windows together.
    """
    # A place needs ``bits`` bits; the hash fills the others.
    return F.expr("""
        case when size(words) < 4 then 0L else
        cast(transform(
            array(sort_array(transform(sequence(0, size(words) - 3), i -> shiftleft(
                xxhash64(words[i], words[i + 1], words[i + 2]), bits) + i))),
            s -> size(array_distinct(flatten(transform(
                filter(sequence(1, size(s) - 1), k -> shiftright(s[k] ^ s[k - 1], bits) = 0),
                k -> transform(array(0, 1, 2, 3, 4, 5), w -> cast(
                    if(w < 3, s[k], s[k - 1]) & (shiftleft(1L, bits) - 1) as int) + w % 3))))))[0]
            as bigint) end""")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed``, the bits of the rules failed.

    A null text counts as empty: it has no words and fails ``few_words``.  Rows
    keep their number and all their columns but those named like a measurement.
    """
    keep = [c for c in docs.columns if c not in {*MEASURES, "failed", "words", "lines", "bits", "body"}]
    body = F.coalesce(F.col("body"), F.lit(""))
    lines = docs.select(*keep, F.col(text).alias("body")).select(
        *keep, body.alias("body"),
        F.filter(F.split(body, BLANKS), lambda w: w != "").alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    sized = lines.withColumn("bits", F.expr("cast(ceil(log2(size(words) + 2)) as int)"))
    # Exploding one struct keeps a later filter from being pushed below the measurements,
    # where it would repeat them for every use.
    measured = sized.select(*keep, F.explode(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words().alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("body") - F.length(F.regexp_replace("body", r"\p{Lu}+", ""))).cast("long").alias("n_upper")))).alias("measured")).select(*keep, "measured.*")
    failed = " + ".join(f"if({rule}, {1 << k}, 0)" for k, rule in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(failed))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, n_failed, n_only): documents that fail each rule of a policy, and those
    that it alone rejects, which dropping the rule would bring back."""
    mask = policy_mask(policy)
    bits = F.col("failed").bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << k).alias("bit"))
                                for k, rule in enumerate(RULES) if mask >> k & 1]))
    return (counts.select("bits", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.expr("bits & r.bit") != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
