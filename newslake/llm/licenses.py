"""License scan by ordered signature rules, in DataFrame functions throughout.

A cheap search for keywords decides which texts are scanned at all, and which of the several
hundred patterns are tried on each. Detections become intervals of words. An interval that
lies within another of the same or a higher level is suppressed, so "gpl version 3" wins over
"gpl". Places of the three base phrases are always reported.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.license_rules import signature_rules

#: Labels reported wherever their phrase stands, suppressed or not.
BASE = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: How sure a detection of each level is.
CERTAINTY = (0.5, 0.8, 0.95)
#: ASCII characters other than letters and digits, one by one: such a class is a table lookup, ranges are not.
NOT_WORD = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARK = "\x01"


def _literal_rules() -> Column:
    """All rules as one constant array; a JSON text keeps the query plan small."""
    rules = [{"label": label, "level": level, "keyword": keyword, "pattern": f"(?<= )(?:{pattern})(?= )", "base": BASE.get(label) == pattern}
             for label, level, keyword, pattern in signature_rules()]
    return F.from_json(F.lit(json.dumps(rules)), "array<struct<label: string, level: int, keyword: string, pattern: string, base: boolean>>")


def _matches(words: Column, rule: Column) -> Column:
    """All places of a rule: a mark is set before each match, and marked words give the starts."""
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    marked = F.split(F.substring(F.regexp_replace(words, rule["pattern"], F.lit(_MARK + "$0")), 2, 1 << 30), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(_MARK), i)), lambda i: i.isNotNull())
    return F.transform(F.arrays_zip(starts.alias("at"), found.alias("text")), lambda m: F.struct(
        m["at"].alias("start"), (m["at"] + F.size(F.split(m["text"], " "))).alias("end"),
        rule["label"].alias("label"), rule["level"].alias("level"), rule["base"].alias("base")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License findings for every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and ``last_word`` (their smallest
    and largest start, words counted from 0), ``base_labels`` and ``labels`` (distinct, sorted, joined by commas),
    ``score`` (certainty of the surest finding, 0 without one) and ``findings`` (the unsuppressed intervals). A null
    text is empty. Repeated rows are scanned each on its own; other columns are ignored.
    """
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), NOT_WORD, " ")), F.lit(" "))
    gate = F.col("low").rlike(" (?:" + "|".join(sorted({r[2] for r in signature_rules()})) + ")")
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), spaced.alias("words"))
            .withColumn("low", F.lower("words")).withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id",
                    F.when(F.col("words") == "  ", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1)
                    .cast("long").alias("n_words"),
                    F.when(gate, F.translate("words", _UPPER, _UPPER.lower())).alias("words")))
    rules = F.filter(_literal_rules(), lambda r: F.col("words").contains(r["keyword"]))
    hits = F.when(F.col("words").isNotNull(), F.flatten(F.transform(rules, lambda r: _matches(F.col("words"), r))))
    rows = rows.select("row", "doc_id", "n_words", F.explode_outer(hits).alias("hit")).select("row", "doc_id", "n_words", "hit.*")

    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("level"), "label", F.desc("base"))
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.lit(False)
    for level in range(1, len(CERTAINTY) + 1):
        reach = F.max(F.when(F.col("level") >= level, F.col("end"))).over(before)
        covered = covered | ((F.col("level") == level) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    rows = rows.withColumn("kept", F.col("label").isNotNull() & ~covered)
    sure = F.get(F.array(*map(F.lit, CERTAINTY)), F.col("level") - 1)
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return rows.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.count_if(F.coalesce("base", F.lit(False))).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("kept") | F.col("base")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("kept"), sure)), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(F.col("kept"), F.struct("start", "end", "label", "level"))).alias("findings")).drop("row")
