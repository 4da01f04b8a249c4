"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule; which bits reject a document is decided afterwards by a named policy, so policies
can be compared and rules ablated without reading any text again.

Defined cases: a null text counts as a text without words; an empty text likewise. A
document's row stays a row of the ledger whatever its other columns hold (nulls, repeated ids).
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import free_name
from eventide.session import work_dir
from eventide.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_words")

# Rule name -> test on the measurements that a failing document meets. A rule's bit is its
# position; stored ledgers rely on it, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capital_words": "2 * n_capital_words > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")
POLICIES = {
    "base": BASE_RULES,
    "prose-1": (*BASE_RULES, "many_symbols", "repeated_lines", "capital_words"),
    "prose-2": tuple(RULES),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words that
    lie in a three-word window found at least twice in the text.
    """
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, end = Counter(windows), 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                repeated += start + 3 - max(start, end)
                end = start + 3
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(bytes.isupper, words)),
    )


def _measure(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure_text(t.as_py()) for t in texts), strict=True) if len(texts) else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def mask(policy: str) -> int:
    """The bits of the rules that reject a document under ``policy``."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """``docs`` with a struct column ``into``: all measurements and ``fail_bits``."""
    measured = free_name(docs, "measured")
    # Non-deterministic, so that the optimizer never evaluates it a second time in a filter.
    measure = F.arrow_udf(_measure, ", ".join(f"{m} bigint" for m in MEASURES)).asNondeterministic()
    bits = F.lit(0).cast("bigint")
    for bit, test in enumerate(RULES.values()):
        for name in MEASURES:
            test = test.replace(name, f"{measured}.{name}")
        bits = bits + F.when(F.expr(test), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint")
    fields = [F.col(f"{measured}.{name}").alias(name) for name in MEASURES]
    return (
        docs.withColumn(measured, measure(F.col(text)))
        .withColumn(into, F.struct(*fields, bits.alias("fail_bits")))
        .drop(measured)
    )


def passes(fail_bits: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under ``policy``."""
    return fail_bits.bitwiseAND(F.lit(mask(policy))) == 0


def ablation(fail_bits: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` contributes: how many documents fail it, and how many fail
    it alone, which are those that dropping the rule would bring back.

    ``fail_bits`` holds a column of that name. Documents are first counted per bit pattern, of
    which there are at most two to the number of rules.
    """
    patterns = fail_bits.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of(r)).alias("bit")) for r in POLICIES[policy]])
    return (
        patterns.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.expr("bits & r.bit") != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def mask_of(rule: str) -> int:
    """The bit of one rule."""
    return 1 << list(RULES).index(rule)


def accepted(docs: DataFrame, policy: str = "prose-2") -> DataFrame:
    """The documents that ``policy`` keeps, with their columns unchanged."""
    into = free_name(docs, "ledger")
    return ledger(docs, into=into).where(passes(F.col(f"{into}.fail_bits"), policy)).drop(into)


def document_quality(spark: SparkSession, base: str, policy: str = "prose-2") -> DataFrame:
    """Each document's measurements, failure bits and verdict. For every rule of the policy that it
    fails, ``failed_rules`` says how many documents fail the rule and how many fail it alone."""
    path = work_dir(spark, "ledger")
    ledger(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "ledger.*").write.parquet(path)
    docs = spark.read.parquet(path)
    bits = F.col("fail_bits")
    failed = F.filter(F.array(*[F.when(bits.bitwiseAND(F.lit(mask_of(r))) != 0, F.lit(r)) for r in POLICIES[policy]]), F.isnotnull)
    patterns = docs.select("fail_bits").distinct().select("fail_bits", F.explode(failed).alias("rule"))
    effects = patterns.join(ablation(docs, policy), "rule").groupBy("fail_bits").agg(
        F.sort_array(F.collect_list(F.struct("rule", "n_failed", "n_failed_alone"))).alias("failed_rules")
    )
    # There are at most two to the number of rules bit patterns, so they can go to every task.
    return docs.join(F.broadcast(effects), "fail_bits", "left").select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~passes(bits, "base")).alias("base_failed"),
        passes(bits, policy).alias("kept"),
        "n_lines",
        "n_capital_words",
        "fail_bits",
        F.lit(policy).alias("policy"),
        F.coalesce("failed_rules", F.array()).alias("failed_rules"),
    )
