"""Evaluation of scored rows: confusion counts, class-weighted threshold
metrics and the area under the ROC curve, for many models at once.

``scored`` holds a 0/1 ``label``, a 0/1 ``prediction`` and a raw ``score``
(larger means more likely positive); ``groups`` names the columns that
identify one model's results (for example run and algorithm). Every metric
is computed per group in a single distributed job.

Threshold metrics follow Spark's ``MulticlassClassificationEvaluator``:
for each class c present as a label, ``s`` rows have label c, ``p`` rows
predict c and ``tp`` do both; weighted F1 is ``sum (s/N) 2tp/(s+p)``,
weighted recall ``sum (s/N) tp/s`` (always equal to accuracy) and weighted
precision ``sum (s/N) tp/p``. A ratio with a zero denominator counts as 0.

The AUC is the probability that a random positive outscores a random
negative, ties counting one half (Hanley and McNeil 1982). It needs, for
each positive, the number of negatives scored below it: a running sum over
the sorted scores of a group. Scores are first collapsed to distinct values
with their positive and negative counts. These are sorted range by range, so
that a group holding a third of all rows is spread over many tasks. Each range
adds up its own running sum, and the ranges' totals, one row each, supply what
lies below.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from labelscope.functions.columns import rank_in
from labelscope.operators.joins import MAX_BROADCAST_SKETCH_ROWS, lookup_join
from labelscope.plans.tables import written

METRICS = ("f1", "accuracy", "recall", "precision", "auc")


def confusion_counts(
    scored: DataFrame,
    groups: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """``(*groups, label, prediction, n)`` for every combination that occurs."""
    return scored.groupBy(*groups, label, prediction).agg(F.count(F.lit(1)).alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def threshold_metrics(
    scored: DataFrame,
    groups: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence[float] = (0.0, 1.0),
) -> DataFrame:
    """``(*groups, f1, accuracy, recall, precision)`` from one aggregate per group."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == F.col(prediction)).alias("_hits")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if(F.col(label) == F.lit(c)).alias(f"_s{i}"),
            F.count_if(F.col(prediction) == F.lit(c)).alias(f"_p{i}"),
            F.count_if((F.col(label) == F.lit(c)) & (F.col(prediction) == F.lit(c))).alias(f"_tp{i}"),
        ]
    counts = scored.groupBy(*groups).agg(*aggs)
    n = F.col("_n").cast("double")
    f1 = recall = precision = F.lit(0.0)
    for i in range(len(classes)):
        s, p, tp = F.col(f"_s{i}"), F.col(f"_p{i}"), F.col(f"_tp{i}")
        weight = s / n
        f1 = f1 + F.when(s > 0, weight * _ratio(2 * tp, s + p)).otherwise(0.0)
        recall = recall + F.when(s > 0, weight * _ratio(tp, s)).otherwise(0.0)
        precision = precision + F.when(s > 0, weight * _ratio(tp, p)).otherwise(0.0)
    return counts.select(
        *groups,
        f1.alias("f1"),
        (F.col("_hits") / n).alias("accuracy"),
        recall.alias("recall"),
        precision.alias("precision"),
    )


def _score_counts(scored: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """One row per group and distinct score with its positive and negative counts."""
    return scored.groupBy(*groups, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1.0).alias("_pos"),
        F.count_if(F.col(label) == 0.0).alias("_neg"),
    )


def _marked(scored: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """Each row's score, with 1 in ``_pos`` or ``_neg``."""
    one = lambda value: F.when(F.col(label) == value, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return scored.select(*groups, F.col(score).alias("_score"), one(1.0).alias("_pos"), one(0.0).alias("_neg"))


def _blocked(counts: DataFrame, groups: Sequence[str], blocks: int, accuracy: int) -> DataFrame:
    """Tag each row of ``counts`` with an order-preserving block number per group.

    Blocks hold about equally many rows of ``counts``, and equal scores share
    a block. Where every scored row counts, a heavily tied score is a bound
    itself and shares its block with no other such score.
    """
    cuts = [i / blocks for i in range(1, blocks)]
    bounds = counts.groupBy(*groups).agg(F.percentile_approx("_score", F.array(*[F.lit(c) for c in cuts]), accuracy).alias("_bounds"))
    # One row of `blocks - 1` doubles per group: broadcast only for few groups.
    tagged = lookup_join(counts, bounds, groups, max_broadcast_rows=MAX_BROADCAST_SKETCH_ROWS, match_nulls=True)
    return tagged.select(*groups, "_score", "_pos", "_neg", rank_in("_score", "_bounds", blocks - 1).alias("_block"))


def _negatives_before_block(tagged: DataFrame, groups: Sequence[str]) -> DataFrame:
    per_block = tagged.groupBy(*groups, "_block").agg(
        F.sum("_neg").alias("_neg_block"),
        F.sum("_pos").alias("_pos_block"),
    )
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return per_block.withColumn("_neg_before", F.coalesce(F.sum("_neg_block").over(before), F.lit(0)))


def _auc_from(contrib: DataFrame, groups: Sequence[str], pos: str, neg: str) -> DataFrame:
    totals = contrib.groupBy(*groups).agg(
        F.sum("_credit").alias("_credit"),
        F.sum(pos).cast("double").alias("_p"),
        F.sum(neg).cast("double").alias("_q"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_credit") / (F.col("_p") * F.col("_q")))
    return totals.select(*groups, auc.alias("auc"))


def _range_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each model in a range of sorted scores: its lowest score, positives, negatives, and credit among these.

    A model that goes on in the next batch is held back until it ends.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tag, pos, neg = (batch.column(c).to_numpy() for c in ("_tag", "_pos", "_neg"))
        first = np.flatnonzero(np.append(True, tag[1:] != tag[:-1]))
        size = np.diff(np.append(first, len(tag)))
        goes_on = held is not None and held.column("_tag")[0].as_py() == tag[0]
        before = np.cumsum(neg) - neg
        below = before - np.repeat(before[first], size)
        sums = np.stack([np.add.reduceat(x, first) for x in (pos, neg, pos * (below + 0.5 * neg))]).astype(float)
        if goes_on:
            p, q, credit = (held.column(c)[0].as_py() for c in ("_p", "_q", "_credit"))
            sums[:, 0] += p, q, credit + q * sums[0, 0]
        rows = batch.select([c for c in batch.schema.names if c not in ("_pos", "_neg")]).take(pa.array(first))
        if goes_on:
            rows = pa.Table.from_batches([held.select(rows.schema.names), rows.slice(1)]).combine_chunks().to_batches()[0]
        for name, values in zip(("_p", "_q", "_credit"), sums, strict=True):
            rows = rows.append_column(name, pa.array(values))
        if held is not None and not goes_on:
            yield held
        held = rows.slice(len(first) - 1)
        yield rows.slice(0, len(first) - 1)
    if held is not None:
        yield held


def roc_auc(scored: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """``(*groups, auc)``: exact area under the ROC curve; NULL without both classes."""
    groups = list(groups)
    counts = _score_counts(scored, groups, label, score)
    tagged = counts.select(*groups, F.xxhash64(*groups).alias("_tag"), "_score", "_pos", "_neg")
    order = ["_tag", *groups, "_score"]
    ranged = tagged.repartitionByRange(*order).sortWithinPartitions(*order)
    shape = StructType([f for f in tagged.schema if f.name not in ("_pos", "_neg")])
    for name in ("_p", "_q", "_credit"):
        shape = shape.add(name, DoubleType())
    sums = ranged.mapInArrow(_range_sums, shape)
    # One row for each model in each range: few, however many scores there are.
    lower = Window.partitionBy(*groups).orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    credit = F.col("_credit") + F.col("_p") * F.coalesce(F.sum("_q").over(lower), F.lit(0.0))
    return _auc_from(sums.withColumn("_credit", credit), groups, "_p", "_q")


def roc_auc_binned(
    scored: DataFrame,
    groups: Sequence[str],
    label: str = "label",
    score: str = "score",
    bins: int = 1000,
    accuracy: int = 10000,
) -> DataFrame:
    """``(*groups, auc)`` on a curve thinned to about ``bins`` thresholds.

    Scores are cut at approximate quantiles and each bin is treated as one
    tied score, so the error is at most half the largest bin's share (about
    ``0.5 / bins``). No window ever sees more than ``bins`` rows per group.
    """
    tagged = _blocked(_marked(scored, groups, label, score), groups, bins, accuracy)
    per_block = _negatives_before_block(tagged, groups)
    credit = F.col("_pos_block") * (F.col("_neg_before") + F.lit(0.5) * F.col("_neg_block"))
    return _auc_from(per_block.withColumn("_credit", credit), groups, "_pos_block", "_neg_block")


def roc_curve(
    scored: DataFrame,
    groups: Sequence[str],
    label: str = "label",
    score: str = "score",
    bins: int = 1000,
    accuracy: int = 10000,
) -> DataFrame:
    """``(*groups, point, threshold, fpr, tpr)``: the ROC curve thinned to at
    most ``bins`` thresholds at approximate score quantiles.

    Point k predicts positive for scores at or above ``threshold`` (the lowest
    score of its bin), counting from the highest bin; the last point is
    (1, 1). Windows see one row per bin, never scored rows.
    """
    groups = list(groups)
    tagged = _blocked(_marked(scored, groups, label, score), groups, bins, accuracy)
    per_bin = tagged.groupBy(*groups, "_block").agg(
        F.min("_score").alias("threshold"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q")
    )
    from_top = Window.partitionBy(*groups).orderBy(F.col("_block").desc())
    whole = Window.partitionBy(*groups)
    cum_p = F.sum("_p").over(from_top.rowsBetween(Window.unboundedPreceding, 0))
    cum_q = F.sum("_q").over(from_top.rowsBetween(Window.unboundedPreceding, 0))
    total_p, total_q = F.sum("_p").over(whole), F.sum("_q").over(whole)
    return per_bin.select(
        *groups,
        F.row_number().over(from_top).cast("int").alias("point"),
        "threshold",
        F.when(total_q > 0, cum_q / total_q).alias("fpr"),
        F.when(total_p > 0, cum_p / total_p).alias("tpr"),
    )


def score_calibration(
    scored: DataFrame,
    groups: Sequence[str],
    label: str = "label",
    score: str = "score",
    bins: int = 10,
    accuracy: int = 10000,
) -> DataFrame:
    """``(*groups, bin, n, mean_score, positive_rate)``: scores cut into
    ``bins`` equal-count bins at sketched quantiles (bin 1 lowest), with the
    observed share of positives in each, to judge whether scores read as
    probabilities. Bins are found by a compiled search over the cut points;
    no group is gathered in one task.
    """
    groups = list(groups)
    cuts = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    bounds = scored.groupBy(*groups).agg(F.percentile_approx(score, cuts, accuracy).alias("_bounds"))
    tagged = lookup_join(scored.select(*groups, label, score), bounds, groups, max_broadcast_rows=MAX_BROADCAST_SKETCH_ROWS)
    binned = tagged.select(*groups, label, score, (rank_in(score, "_bounds", bins - 1) + 1).alias("bin"))
    return binned.groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"),
    ).withColumn("bin", F.col("bin").cast("int"))


def evaluate_models(
    scored: DataFrame,
    groups: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
) -> DataFrame:
    """``(*groups, f1, accuracy, recall, precision, auc)``: all five hold-out metrics per model."""
    threshold = threshold_metrics(scored, groups, label, prediction)
    auc = roc_auc(scored, groups, label, score)
    return threshold.join(auc, list(groups), "left").select(*groups, *METRICS)


def weighted_f1(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, f1)``: class-weighted F1, not the positive class's F1."""
    return threshold_metrics(scored, groups).select(*groups, "f1")


def accuracy(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, accuracy)``: share of rows predicted correctly."""
    return threshold_metrics(scored, groups).select(*groups, "accuracy")


def weighted_recall(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, recall)``: class-weighted recall (equals accuracy for 0/1 predictions)."""
    return threshold_metrics(scored, groups).select(*groups, "recall")


def weighted_precision(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, precision)``: class-weighted precision."""
    return threshold_metrics(scored, groups).select(*groups, "precision")


def compare_models(scored_by_name: dict[str, DataFrame], name: str = "algorithm") -> DataFrame:
    """``(name, f1, accuracy, recall, precision, auc)``: one row per named scored table.

    The tables are stacked with their name and evaluated in one job.
    """
    parts = [df.select(F.lit(key).alias(name), "label", "prediction", "score") for key, df in scored_by_name.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return evaluate_models(stacked, [name])


def best_models(metrics: DataFrame, within: Sequence[str], name: str = "algorithm") -> DataFrame:
    """The best model of each ``within`` group: highest f1, then higher auc
    (NULL lowest), then the alphabetically first name. The window sees one
    row per model, never scored rows."""
    order = Window.partitionBy(*within).orderBy(F.col("f1").desc(), F.col("auc").desc_nulls_last(), F.col(name))
    ranked = metrics.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def sensitivity_threshold(
    scored: DataFrame, groups: Sequence[str], percent: int = 95, label: str = "label", score: str = "score"
) -> DataFrame:
    """``(*groups, threshold, n_flagged, sensitivity, specificity)``: the highest
    score that, with all above it, holds ``percent`` % of the positives.

    Groups without a positive give no row; specificity is NULL without
    negatives. NaN counts as the highest score.
    """
    groups = list(groups)
    counts = scored.groupBy(*groups, F.col(score).alias("_score")).agg(
        F.count("*").alias("_n"), F.count_if(F.col(label) == 1.0).alias("_pos"), F.count_if(F.col(label) == 0.0).alias("_neg")
    )
    # Sorted range by range; the ranges' totals tell in which one the limit lies, and only its scores are added up.
    ranged = counts.where("_pos > 0").repartitionByRange(*groups, "_score").withColumn("_range", F.spark_partition_id())
    positives = written(ranged.select(*groups, "_range", "_score", "_pos"), "ranged-scores")
    sums = positives.groupBy(*groups, "_range").agg(F.sum("_pos").alias("_held"))
    higher = Window.partitionBy(*groups).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumns({"_above": F.coalesce(F.sum("_held").over(higher), F.lit(0)), "_all": F.sum("_held").over(Window.partitionBy(*groups))})
    enough = lambda caught: 100 * caught >= percent * F.col("_all")
    reached = sums.where(~enough(F.col("_above")) & enough(F.col("_above") + F.col("_held"))).drop("_held")
    from_top = Window.partitionBy(*groups).orderBy(F.col("_score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    limits = lookup_join(positives, reached, [*groups, "_range"]).withColumn("_caught", F.col("_above") + F.sum("_pos").over(from_top))
    limits = limits.where(enough(F.col("_caught"))).groupBy(*groups).agg(F.max("_score").alias("threshold"))
    flagged = F.col("_score") >= F.col("threshold")
    share = lambda c, of: F.try_divide(F.sum(F.when(c, F.col(of)).otherwise(0)), F.sum(of))
    return counts.join(limits, groups).groupBy(*groups, "threshold").agg(
        F.sum(F.when(flagged, F.col("_n")).otherwise(0)).alias("n_flagged"),
        share(flagged, "_pos").alias("sensitivity"),
        share(~flagged, "_neg").alias("specificity"),
    )


def paired_outcomes(scored: DataFrame, within: Sequence[str], key: str, name: str = "algorithm", critical: float = 3.841) -> DataFrame:
    """``(*within, algorithm_a, algorithm_b, n_rows, n_only_a, n_only_b, statistic, is_different)``:
    McNemar's test of every two models on the rows that both have scored.

    Each row's outcomes are first gathered into one list, as long as there
    are models, and the pairs are taken from it, so the score table is never
    joined to itself. Only rows that one model alone got right count in the
    statistic, ``(a - b)^2 / (a + b)`` without continuity correction; it is
    NULL where there are none. ``critical`` is the 5 % level of one degree of
    freedom.
    """
    right = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    outcomes = scored.groupBy(*within, key).agg(F.sort_array(F.collect_list(F.struct(F.col(name).alias("name"), right.alias("right")))).alias("_all"))
    pairs = F.flatten(
        F.transform("_all", lambda a: F.transform(F.filter("_all", lambda b: b["name"] > a["name"]), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    found = outcomes.select(*within, F.explode(pairs).alias("_pair"))
    only = lambda x, y: F.count_if(F.col(f"_pair.{x}.right") & ~F.col(f"_pair.{y}.right"))
    counts = found.groupBy(*within, F.col("_pair.a.name").alias(f"{name}_a"), F.col("_pair.b.name").alias(f"{name}_b")).agg(
        F.count("*").alias("n_rows"), only("a", "b").alias("n_only_a"), only("b", "a").alias("n_only_b")
    )
    apart, both = F.col("n_only_a") - F.col("n_only_b"), F.col("n_only_a") + F.col("n_only_b")
    statistic = F.try_divide((apart * apart).cast("double"), both.cast("double"))
    return counts.withColumn("statistic", statistic).withColumn("is_different", F.coalesce(F.col("statistic") > critical, F.lit(False)))
