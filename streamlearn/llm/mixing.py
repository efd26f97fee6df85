"""Mixing documents so that domains reach target shares of all tokens.

A document belongs to each domain in part: a classifier fitted on labelled
texts gives the probabilities. Each document gets a rate, the number of times
it should occur. The rates solve a least-squares problem (expected tokens of
each domain against its target) by projected gradient steps. A step needs only
the domains' totals, one row for the whole table, so the work is one
aggregation for each step and no document's rate leaves the executors.

All row-sized work is DataFrame and Spark ML operations inside the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved

#: Distinct labelled texts of each domain that the classifier is fitted on at most, and its word buckets.
FIT_DOCUMENTS, BUCKETS = 2_000, 1 << 12
#: Gradient steps between two stored tables of rates, and the change of a domain's share that ends the steps.
STORED_STEPS, TOLERANCE = 4, 1e-5
#: Steps after which the search for rates is given up.
MOST_STEPS = 1000


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def fit_domains(labelled: DataFrame, max_documents: int = FIT_DOCUMENTS) -> tuple[list[str], PipelineModel | None]:
    """The domains in ``labelled`` (``text``, ``domain``) and a model of their words; null domains are left out.

    About ``max_documents`` distinct texts of each domain are used, chosen by a
    hash of the text, and all of a domain that has no more. A null text counts
    as empty. There is no model for fewer than two domains.
    """
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("domain").cast("string")).filter("domain IS NOT NULL")
    distinct = F.approx_count_distinct(F.xxhash64("text"))
    counts = {row.domain: row.n for row in labelled.groupBy("domain").agg(distinct.alias("n")).orderBy("domain").collect()}
    if len(counts) < 2:
        return list(counts), None
    of_domain = lambda values: F.element_at(F.create_map(*(F.lit(x) for pair in zip(counts, values) for x in pair)), F.col("domain"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < of_domain([max_documents / n for n in counts.values()])
    rows = labelled.filter(chosen).distinct().select(of_domain(map(float, range(len(counts)))).alias("label"), words_of(F.col("text")).alias("words"))
    stages = [HashingTF(inputCol="words", outputCol="counts", numFeatures=BUCKETS), Normalizer(inputCol="counts", outputCol="features", p=1.0),
              LogisticRegression(family="multinomial", regParam=1e-3, maxIter=20)]
    return list(counts), Pipeline(stages=stages).fit(saved(rows, "domain-fit"))


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 0.0) -> DataFrame:
    """``documents`` without ``text``, with ``tokens``, ``memberships``, ``rate`` and ``copies``.

    ``tokens`` counts the words of ``text``. ``memberships`` maps each labelled
    domain to the document's probability. ``rate`` is at least ``least_rate``;
    the totals aim at the smallest corpus in which no domain has to shrink.
    ``copies`` rounds the rate up or down by a hash of the row, so that the
    expected number is the rate: 0 drops the document.

    Targets are rescaled over the labelled domains; one without a target has
    target 0. If no labelled domain has a target, or the table is empty, all
    rates are 1. A null or blank text has 0 tokens and rate 1.
    """
    domains, model = fit_domains(labelled)
    kept = [c for c in documents.columns if c not in ("text", "tokens", "memberships", "rate", "copies")]
    rows = documents.select(F.struct(*kept).alias("kept"), F.xxhash64("text", *kept).alias("key"), words_of(F.col("text")).alias("words"))
    if model:
        rows = model.transform(rows).withColumn("shares", vector_to_array("probability"))
    else:
        rows = rows.withColumn("shares", F.array(*(F.lit(1.0) for _ in domains)).cast("array<double>"))
    rows = saved(rows.select("kept", "key", F.size("words").alias("tokens"), "shares", F.lit(1.0).alias("rate")), "memberships")
    wanted = np.array([max(0.0, targets.get(d, 0.0)) for d in domains])
    if wanted.sum() > 0:
        rows = _solve(rows, wanted / wanted.sum(), least_rate)
    draw = F.pmod(F.xxhash64("key", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return rows.select("kept.*", "tokens", F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), "shares").alias("memberships"),
                       "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))


def _solve(rows: DataFrame, wanted: np.ndarray, least_rate: float) -> DataFrame:
    """Rates whose expected domain totals are nearest to the targets.

    The distance is measured in the metric in which a step of size 1 is right
    for every direction, and each document's step is scaled by its tokens.
    """
    count = len(wanted)
    share = [F.col("shares")[k] for k in range(count)]
    sums = [F.sum(F.col("tokens") * a * b) for a in share for b in share]
    spread = np.array([x or 0.0 for x in rows.agg(*sums).first()]).reshape(count, count)
    natural = spread.sum(axis=1)
    if not natural.sum():
        return rows
    total = max(n / w for n, w in zip(natural, wanted) if w)
    metric = np.linalg.pinv(spread)
    rate, before, step = F.col("rate"), None, 0
    while True:
        reached = np.array(rows.agg(*(F.sum(rate * F.col("tokens") * s) for s in share)).first(), float)
        if before is not None and np.abs(reached - before).max() <= TOLERANCE * total:
            return rows.withColumn("rate", rate)
        before, step = reached, step + 1
        if step > MOST_STEPS or not np.isfinite(reached).all():
            raise ValueError(f"no rates found after {step} steps; the last domain totals were {reached}")
        slope = metric @ (reached - wanted * total)
        change = sum((s * float(g) for s, g in zip(share, slope)), F.lit(0.0))
        rate = F.when(F.col("tokens") > 0, F.greatest(F.lit(float(least_rate)), rate - change)).otherwise(1.0)
        if step % STORED_STEPS == 0:
            rows = saved(rows.withColumn("rate", rate), "rates")
            rate = F.col("rate")
