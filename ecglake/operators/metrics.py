"""Evaluation of scored records: confusion, class reports, accuracy slices, ROC.

Every function takes a `scored` DataFrame (record_id, label, prediction,
probability array<double>) and returns a small table. Aggregates are grouped
by class, so partial aggregation keeps the shuffles tiny; ROC curves use
distributed running totals rather than one sort per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecglake.operators.ordering import running_totals
from ecglake.session import with_scalars

# Class count of the default taxonomy.
NUM_CLASSES = 8

# Severity at or above which a case is severe, and at or below which a prediction is benign.
SEVERE_FROM = 5
BENIGN_UP_TO = 2

# Clinical penalty for a severe true class predicted as Normal (class 0).
PENALTIES = {7: 5, 6: 4, 5: 3}


def argmax(arr: Column) -> Column:
    """Index of the first greatest element."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def prediction_outcomes(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Scored rows with group names, correct flag, severity error, critical flag and band."""
    names = F.broadcast(classes.select("label", "diagnosis_label"))
    true_names = names.select(F.col("label"), F.col("diagnosis_label").alias("true_label"))
    pred_names = names.select(F.col("label").alias("prediction"), F.col("diagnosis_label").alias("predicted_label"))
    out = scored.join(true_names, "label", "left").join(pred_names, "prediction", "left")
    return out.select(
        "record_id", "label", "prediction", "true_label", "predicted_label",
        (F.col("label") == F.col("prediction")).cast("int").alias("correct"),
        (F.col("label") - F.col("prediction")).cast("int").alias("severity_error"),
        is_critical().alias("critical"),
        severity_band(F.col("prediction")).alias("band"),
    )


def is_critical(label: Column | None = None, prediction: Column | None = None) -> Column:
    label = F.col("label") if label is None else label
    prediction = F.col("prediction") if prediction is None else prediction
    return (label >= SEVERE_FROM) & (prediction <= BENIGN_UP_TO)


def severity_band(prediction: Column) -> Column:
    """'green' below 3, 'orange' below 5, else 'red'."""
    return F.when(prediction < 3, "green").when(prediction < 5, "orange").otherwise("red")


def class_grid(scored: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """All (label, prediction) cells of a K x K matrix per group.

    K covers every class that the scores or rows name; without rows it is the default taxonomy's.
    """
    sizes_named = [F.array_size("probability")] if "probability" in scored.columns else []
    named = F.greatest(*sizes_named, F.col("label") + 1, F.col("prediction") + 1)
    sizes = scored.groupBy(*groups).agg(F.coalesce(F.max(named), F.lit(NUM_CLASSES)).cast("int").alias("_k"))
    every = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
    return sizes.select("*", every.alias("label")).select(*groups, "label", every.alias("prediction"))


def confusion_matrix(scored: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Counts per (label, prediction) over all cells, with column- and row-normalised shares."""
    counts = scored.groupBy(*groups, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = class_grid(scored, groups)
    cells = grid.join(counts, [*groups, "label", "prediction"], "left").select(
        *groups, "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    col_w = Window.partitionBy(*groups, "prediction")
    row_w = Window.partitionBy(*groups, "label")
    return cells.select(
        *groups, "label", "prediction", "n",
        F.coalesce(F.try_divide(F.col("n"), F.sum("n").over(col_w)), F.lit(0.0)).cast("double").alias("by_column"),
        F.coalesce(F.try_divide(F.col("n"), F.sum("n").over(row_w)), F.lit(0.0)).cast("double").alias("by_row"),
    )


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0)).cast("double")


def class_report(confusion: DataFrame, normalize: str = "none", groups: tuple[str, ...] = ()) -> DataFrame:
    """Per class: sensitivity, specificity, precision, F1 and support; 0 on zero denominators."""
    v = F.col("n").cast("double") if normalize == "none" else F.col("by_row")
    cells = confusion.select(*groups, "label", "prediction", v.alias("v"))
    tp = cells.where(F.col("label") == F.col("prediction")).select(*groups, F.col("label").alias("c"), F.col("v").alias("tp"))
    rows = cells.groupBy(*groups, F.col("label").alias("c")).agg(F.sum("v").alias("row_sum"))
    cols = cells.groupBy(*groups, F.col("prediction").alias("c")).agg(F.sum("v").alias("col_sum"))
    total = cells.groupBy(*groups).agg(F.sum("v").alias("total")) if groups else cells.agg(F.sum("v").alias("total"))
    per = tp.join(rows, [*groups, "c"]).join(cols, [*groups, "c"])
    per = per.join(F.broadcast(total), list(groups)) if groups else with_scalars(per, total)
    fn = F.col("row_sum") - F.col("tp")
    fp = F.col("col_sum") - F.col("tp")
    tn = F.col("total") - F.col("tp") - fn - fp
    sens = _safe(F.col("tp"), F.col("tp") + fn)
    prec = _safe(F.col("tp"), F.col("tp") + fp)
    return per.select(
        *groups,
        F.lit(normalize).alias("normalize"),
        F.col("c").cast("int").alias("label"),
        sens.alias("sensitivity"),
        _safe(tn, tn + fp).alias("specificity"),
        prec.alias("precision"),
        _safe(2 * prec * sens, prec + sens).alias("f1"),
        (F.col("tp") + fn).cast("double").alias("support"),
    )


def report_averages(report: DataFrame) -> DataFrame:
    """Macro and support-weighted sensitivity, specificity and F1 per normalize mode."""
    metrics = ("sensitivity", "specificity", "f1")
    macro = report.groupBy("normalize").agg(*[F.avg(m).alias(m) for m in metrics]).withColumn("average", F.lit("macro"))
    weighted = report.groupBy("normalize").agg(
        *[_safe(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(m) for m in metrics]
    ).withColumn("average", F.lit("weighted"))
    return macro.unionByName(weighted).select("normalize", "average", *metrics)


def accuracy_summary(scored: DataFrame) -> DataFrame:
    """Overall accuracy (label null) and recall with count per true class present."""
    correct = (F.col("label") == F.col("prediction")).cast("double")
    overall = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy")).select(
        F.lit(None).cast("int").alias("label"), "n", "accuracy"
    )
    per = scored.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"))
    return overall.unionByName(per.select(F.col("label").cast("int"), "n", "accuracy"))


def accuracy_by_age(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """Accuracy and count per non-null age band."""
    correct = (F.col("label") == F.col("prediction")).cast("double")
    return (
        scored.join(bands, "record_id").where(F.col("age_band").isNotNull())
        .groupBy("age_band").agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"))
    )


def macro_scores(scored: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Macro precision, recall and F1 over classes seen, balanced accuracy and clinical score."""
    confusion = confusion_matrix(scored, groups)
    report = class_report(confusion, "none", groups)
    classes_seen = scored.select(*groups, "label").unionByName(
        scored.select(*groups, F.col("prediction").alias("label"))
    ).distinct()
    seen = report.join(classes_seen, [*groups, "label"], "left_semi")
    macro = seen.groupBy(*groups).agg(
        F.avg("precision").alias("macro_precision"),
        F.avg("sensitivity").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )
    balanced = report.where(F.col("support") > 0).groupBy(*groups).agg(F.avg("sensitivity").alias("balanced_accuracy"))
    pen = F.lit(0)
    for true_class, weight in PENALTIES.items():
        pen = F.when((F.col("label") == true_class) & (F.col("prediction") == 0), weight).otherwise(pen)
    penalty = scored.groupBy(*groups).agg(F.avg(pen.cast("double")).alias("mean_penalty"))
    joined = macro.join(balanced, list(groups)).join(penalty, list(groups)) if groups else \
        with_scalars(with_scalars(macro, balanced), penalty)
    return joined.select(
        *groups, "macro_precision", "macro_recall", "macro_f1", "balanced_accuracy",
        (F.col("balanced_accuracy") - 0.01 * F.col("mean_penalty")).alias("clinical_score"),
    )


def critical_error_rate(scored: DataFrame) -> DataFrame:
    """Severe cases predicted benign or normal, as a share of all rows and of severe rows."""
    agg = scored.agg(
        F.count_if(is_critical()).alias("n_critical"),
        F.count_if(F.col("label") >= SEVERE_FROM).alias("n_severe"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "n_critical", "n_severe", "n",
        F.try_divide(F.col("n_critical"), F.col("n")).cast("double").alias("share_all"),
        F.try_divide(F.col("n_critical"), F.col("n_severe")).cast("double").alias("share_severe"),
    )


def class_scores(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and class: (keep..., record_id, class, positive, score)."""
    return scored.select(
        *keep, "record_id", "label", F.posexplode("probability").alias("cls", "score")
    ).select(*keep, "record_id", F.col("cls").cast("int").alias("class"),
             (F.col("label") == F.col("cls")).alias("positive"), "score")


def roc_curves(scores: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """ROC points and trapezoid AUC per group and class from (class, positive, score) rows.

    Scores are first reduced to one row per distinct (class, score) with
    positive and negative counts, then cumulated in descending score order.
    Classes without both outcomes get no points.
    """
    g = (*groups, "class")
    per_score = scores.groupBy(*g, "score").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")
    )
    totals = per_score.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where(
        (F.col("P") > 0) & (F.col("N") > 0)
    )
    cum = running_totals(per_score, list(g), [F.col("score").desc()], ["pos", "neg"], "point")
    pts = cum.join(F.broadcast(totals), list(g))
    area = pts.groupBy(*g).agg(
        (F.sum(F.col("pos") * (F.col("N") - F.col("cum_neg") + 0.5 * F.col("neg"))) / (F.first("P") * F.first("N"))).alias("auc")
    )
    points = pts.select(
        *g, F.col("point").cast("int"), F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    origin = totals.select(*g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin).join(F.broadcast(area), list(g)).select(
        *groups, F.col("class").alias("label"), "point", "threshold", "fpr", "tpr", "auc"
    )


def roc_one_vs_rest(scored: DataFrame) -> DataFrame:
    """ROC points and AUC of each class against all others."""
    return roc_curves(class_scores(scored))


def roc_one_vs_normal(scored: DataFrame, normal: int = 0) -> DataFrame:
    """ROC of each class c != normal on rows of class c or normal, scored by p[c] as given."""
    scores = class_scores(scored.withColumn("true_class", F.col("label")), ("true_class",))
    kept = scores.where((F.col("class") != normal) & (F.col("positive") | (F.col("true_class") == normal)))
    return roc_curves(kept.select("record_id", "class", "positive", "score"))


def normal_vs_pathological(scored: DataFrame, normal: int = 0) -> DataFrame:
    """One row: sensitivity, specificity and AUC of the normal class against all others.

    Normal is the positive side. A pathological record counts as right with any
    other prediction than normal. Shares of no rows are 0; without rows on either
    side the AUC is null.
    """
    per_class = scored.groupBy("label").agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == normal).alias("as_normal"))
    is_normal = F.col("label") == normal
    other = lambda column: F.coalesce(F.sum(F.when(~is_normal, F.col(column))), F.lit(0))
    own = lambda column: F.coalesce(F.sum(F.when(is_normal, F.col(column))), F.lit(0))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole).cast("double"), F.lit(0.0))
    rates = per_class.agg(
        own("n").alias("n_normal"), other("n").alias("n_pathological"),
        share(own("as_normal"), own("n")).alias("sensitivity"),
        share(other("n") - other("as_normal"), other("n")).alias("specificity"),
        F.coalesce(F.avg(F.when(~is_normal, 1 - F.col("as_normal") / F.col("n"))), F.lit(0.0)).alias("specificity_by_class"),
    )
    area = roc_one_vs_rest(scored).where(F.col("label") == normal).agg(F.max("auc").alias("auc"))
    return rates.join(F.broadcast(area))


def headline_figures(scored: DataFrame) -> DataFrame:
    """(scope, metric, value): sensitivity, specificity and AUC, averaged over classes and for normal records; null without rows."""
    some = F.col("n") > 0
    averages = report_averages(class_report(confusion_matrix(scored), "row")).where("average = 'macro'")
    overall = averages.select(F.lit("overall").alias("scope"), "sensitivity", "specificity").join(
        F.broadcast(macro_auc(roc_one_vs_rest(scored)).select(F.col("roc_auc_ovr").alias("auc"))))
    normal = normal_vs_pathological(scored).select(
        F.lit("normal_vs_pathological").alias("scope"), "sensitivity", F.col("specificity_by_class").alias("specificity"), "auc")
    table = overall.unionByName(normal).join(F.broadcast(scored.agg(F.count("*").alias("n"))))
    names = ("sensitivity", "specificity", "auc")
    return table.select("scope", *(F.when(some, F.col(c)).cast("double").alias(c) for c in names)).unpivot("scope", list(names), "metric", "value")


def compare_cohorts(scored: DataFrame, cohorts: DataFrame, names: tuple[str, ...] = ("development", "validation")) -> DataFrame:
    """Headline figures of cohorts side by side: scope, metric and a column per cohort.

    A record that several cohorts list counts in each of them, once.
    """
    table = None
    for name in names:
        ids = cohorts.where(F.col("cohort") == name).select("record_id").distinct()
        found = headline_figures(scored.join(ids, "record_id", "left_semi")).withColumnRenamed("value", name)
        table = found if table is None else table.join(found, ["scope", "metric"])
    return table


def tune_thresholds(scored: DataFrame, tuning_ids: DataFrame, check_ids: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    """Per class above normal, the alert threshold that tells it best from the others on the tuning records.

    A record is flagged when the class's probability reaches the threshold. The chosen one has the greatest
    sum of sensitivity and specificity (compared exactly), the lowest of equals. Both are given for the
    tuning and for the check records, beside the share of the class that plain prediction finds among the
    latter. Without tuning records of the class or of others there is no threshold. Shares of no rows are null.
    """
    def rows(ids: DataFrame) -> DataFrame:
        known = scored.join(ids.select("record_id").distinct(), "record_id", "left_semi")
        return class_scores(known, ("prediction",)).where(F.col("class") > 0)

    per_score = rows(tuning_ids).groupBy("class", "score").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg"))
    totals = per_score.groupBy("class").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where("P > 0 and N > 0")
    steps = running_totals(per_score, ["class"], [F.col("score").desc()], ["pos", "neg"]).join(F.broadcast(totals), "class")
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    gain = whole("cum_pos") * whole("N") - whole("cum_neg") * whole("P")
    best = steps.groupBy("class").agg(F.max(F.struct(
        gain.alias("gain"), (-F.col("score")).alias("low"), F.col("score").alias("threshold"),
        (F.col("cum_pos") / F.col("P")).alias("tuned_sensitivity"),
        ((F.col("N") - F.col("cum_neg")) / F.col("N")).alias("tuned_specificity"))).alias("b")).select(
        "class", "b.threshold", "b.tuned_sensitivity", "b.tuned_specificity")

    flagged, own = F.col("score") >= F.col("threshold"), F.col("positive")
    share = lambda part, whole: F.try_divide(F.count_if(part), F.count_if(whole))
    checked = rows(check_ids).join(F.broadcast(best.select("class", "threshold")), "class", "left").groupBy("class").agg(
        F.when(F.first("threshold").isNotNull(), share(own & flagged, own)).alias("checked_sensitivity"),
        F.when(F.first("threshold").isNotNull(), share(~own & ~flagged, ~own)).alias("checked_specificity"),
        share(own & (F.col("prediction") == F.col("class")), own).alias("plain_sensitivity"))
    every = scored.sparkSession.range(1, k).select(F.col("id").cast("int").alias("class"))
    return every.join(F.broadcast(best), "class", "left").join(F.broadcast(checked), "class", "left").withColumnRenamed("class", "label")


def severity_error_distribution(scored: DataFrame) -> DataFrame:
    """Count and share of scored records per severity error, the true minus the predicted severity."""
    errors = scored.groupBy((F.col("label") - F.col("prediction")).cast("int").alias("severity_error")).agg(F.count("*").alias("n"))
    total = errors.agg(F.sum("n").alias("_all"))
    return errors.join(F.broadcast(total)).select("severity_error", "n", (F.col("n") / F.col("_all")).alias("share"))


def macro_auc(roc: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Mean AUC over classes that have a curve."""
    per = roc.groupBy(*groups, "label").agg(F.first("auc").alias("auc"))
    return per.groupBy(*groups).agg(F.avg("auc").alias("roc_auc_ovr"))


def class_probabilities(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Per record and class: group name, probability and rank by descending severity."""
    names = F.broadcast(classes.select("label", "diagnosis_label"))
    rows = scored.select("record_id", F.array_size("probability").alias("k"), F.posexplode("probability").alias("label", "probability"))
    return rows.join(names, "label", "left").select(
        "record_id", F.col("label").cast("int"), "diagnosis_label", "probability",
        (F.col("k") - F.col("label")).cast("int").alias("rank"),
    )
