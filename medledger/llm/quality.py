"""A text quality score from a sparse ensemble of readable rules.

Shallow trees are grown on a dozen text statistics. Every path from a root is a
conjunction of thresholds, a rule; a lasso logistic regression gives most rules
no weight. What remains is compiled into one Spark column expression, so scoring
is a projection over the statistics and needs no model at run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.session import cut_lineage

STATISTICS = ("words", "word_length", "capitals", "digits", "symbols", "spaces", "letters", "stops",
              "distinct_words", "distinct_lines", "longest_word", "repeats")
_CLASSES = np.zeros((256, 6))
for _i, _codes in enumerate((range(65, 91), range(48, 58), b"!\"#$%&*+/<=>@[\\]^_`{|}~", b" \t\n\r\v\f", [*range(65, 91), *range(97, 123), *range(128, 256)], b".,;:?")):
    _CLASSES[list(_codes), _i] = 1


def _describe(text: str) -> list[float]:
    data = text.encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return [float(len(words)), sum(map(len, words)) / n, *shares, len(set(words)) / n, len(set(lines)) / len(lines),
            float(max(map(len, words), default=0)), sum(map(bytes.__eq__, words, words[1:])) / n]


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and the `STATISTICS` of each whole text; null counts as empty, and an empty text has zeros and one distinct line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([_describe(t.as_py() or "") for t in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *STATISTICS])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


Rule = tuple[tuple[str, bool, float], ...]


def rule_column(rule: Rule) -> Column:
    """Whether all thresholds of a rule hold: (statistic, above, threshold)."""
    out = F.lit(True)
    for name, above, threshold in rule:
        out = out & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return out


def tree_rules(tree) -> Iterator[Rule]:
    """The path to every node below the root of a fitted Spark decision tree."""
    def walk(node, path: Rule) -> Iterator[Rule]:
        if path:
            yield path
        if node.subtreeDepth():
            name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
            for above, child in ((False, node.leftChild()), (True, node.rightChild())):
                yield from walk(child, (*path, (name, above, threshold)))

    return walk(tree._java_obj.rootNode(), ())


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic score: `intercept` plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score, from 0 to 1, of a row that has the `STATISTICS` columns."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.weights.items():
            total = total + F.when(rule_column(rule), F.lit(float(weight))).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(rows: DataFrame, label_col: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.001, max_rows: int = 50_000, seed: int = 7) -> RuleEnsemble:
    """Learns rules and weights from rows with the `STATISTICS` and a 0/1 label.

    Rows with another or no label are left out. Above `max_rows` labelled rows
    the model is fitted on about that many of them, drawn at random. With one
    label only, every text scores that label; with none, 0.5.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = rows.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    n, good = rows.agg(F.count("label"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble(0.0 if not n else 20.0 if good else -20.0, {})
    if n > max_rows:
        rows = rows.where(F.abs(F.xxhash64(F.lit(seed), *STATISTICS) % n) < max_rows)
    rows = cut_lineage(rows.coalesce(8), "quality-training")
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    model = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="x").transform(rows))
    rules = sorted({rule for tree in model.trees for rule in tree_rules(tree)})
    flags = rows.select("label", *[rule_column(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=60)
    fitted = lasso.fit(VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="x").transform(flags))
    return RuleEnsemble(fitted.intercept, {r: w for r, w in zip(rules, fitted.coefficients) if w})


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text", **fitting) -> DataFrame:
    """The quality score of every row of `docs`: `doc_id`, `held_out`, `score` and `predicted`.

    `labels` (`doc_id`, `quality`) marks some documents as good (1) or bad (0).
    The model learns from those outside the held-out fifth. A higher score means
    that label 1 is likelier; `predicted` is 1 from `threshold` on. Only the
    text counts: null and empty texts get the score of an empty text.
    """
    rows = cut_lineage(statistics(docs, id_col, text_col), "quality-statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    model = fit(rows.where(~held_out(F.col("doc_id"))).join(known, "doc_id"), **fitting)
    return (rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
