"""Model invariants: probabilities, importances, save and load, and additive Shapley values."""

import random
import tempfile
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ecglake.operators import explain, forest, metrics, tree_values
from ecglake.plans import training
from ecglake.schemas import FEATURES


@pytest.fixture(scope="module")
def learnable(spark):
    """Three classes separated by mean rate, with gaps in age and one rate feature (made up for the test)."""
    rng = random.Random(7)
    rows = []
    for i in range(90):
        label = i % 3
        base = 60.0 + 40.0 * label
        rate = [base + rng.gauss(0, 3) for _ in range(5)]
        age = None if i % 10 == 0 else float(30 + rng.randint(0, 50))
        if i % 17 == 0:
            rate[2] = None
        rows.append((f"p{i:03d}", *rate, age, label))
    schema = "record_id string, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int"
    return spark.createDataFrame(rows, schema)


def test_probabilities_importances_and_accuracy(spark, learnable):
    train = learnable.where(F.substring("record_id", 4, 1).cast("int") % 5 != 0)
    test = learnable.where(F.substring("record_id", 4, 1).cast("int") % 5 == 0)
    model = forest.fit(train, FEATURES, n_estimators=10)
    scored = forest.probabilities(model, test).collect()
    for r in scored:
        assert len(r.probability) == metrics.NUM_CLASSES
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert r.prediction == max(range(len(r.probability)), key=lambda c: (r.probability[c], -c))
    acc = sum(r.prediction == r.label for r in scored) / len(scored)
    assert acc > 0.8
    imp = forest.importances(model)
    assert sum(v for _, v in imp) == pytest.approx(1.0) and all(v >= 0 for _, v in imp)


def test_fits_take_no_more_tasks_than_rows_are_worth(spark, learnable):
    """However many partitions the rows come in, a fit reads them in one order and gives one model."""
    one, many = (forest.importances(forest.fit(learnable.repartition(n), FEATURES, n_estimators=5)) for n in (1, 7))
    assert one == many
    assert [forest.partitions_for(n, 12) for n in (0, 90, 1_200, 60_000, 1_000_000)] == [1, 1, 3, 12, 50]


def test_folds_are_trained_from_few_partitions(spark, learnable):
    rows = learnable.repartition(7).withColumn("fold", F.substring("record_id", 4, 1).cast("int") % 5)
    folds, _, table = training.fold_models(rows, FEATURES, scaling=True, weighted=True)
    assert folds == [0, 1, 2, 3, 4] and table.count() == 4 * 90
    assert table.rdd.getNumPartitions() == 1


def test_replicates_do_not_depend_on_partitions(spark, learnable):
    found = []
    for n in (1, 7):
        rows = learnable.na.fill(70.0).repartition(n)
        m = training.Modeling(spark, "", SimpleNamespace(train_rows=rows, imputed_dataset=rows, n_classes=8))
        found.append(sorted(m.bootstrap_importance({"n_estimators": 2}).collect()))
    assert found[0] == found[1] and len(found[0]) == 20 * len(FEATURES)


def test_saved_pipeline_scores_the_same(spark, learnable):
    model = forest.fit(learnable, FEATURES, n_estimators=5)
    path = tempfile.mkdtemp(prefix="ecglake-model-test-") + "/m"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    a = {r.record_id: (r.prediction, tuple(r.probability)) for r in forest.probabilities(model, learnable).collect()}
    b = {r.record_id: (r.prediction, tuple(r.probability)) for r in forest.probabilities(loaded, learnable).collect()}
    assert a == b
    assert forest.fitted_medians(loaded) == forest.fitted_medians(model)


def test_missing_features_are_imputed_with_training_medians(spark, learnable):
    model = forest.fit(learnable, FEATURES, n_estimators=3)
    medians = forest.fitted_medians(model)
    assert medians["age"] is not None
    blank = spark.createDataFrame([("x", 1)], "record_id string, label int")
    r = forest.probabilities(model, blank).first()
    assert sum(r.probability) == pytest.approx(1.0)


def test_shapley_values_add_up_to_the_probability(spark, learnable):
    model = forest.fit(learnable, FEATURES, n_estimators=5)
    background = learnable.orderBy("record_id").limit(8).select("record_id", *FEATURES)
    records = learnable.where(F.col("record_id").isin("p001", "p010", "p017")).select("record_id", *FEATURES)
    shap = explain.shap_values(model, records, background, FEATURES)
    probs = {r.record_id: r.probability for r in forest.probabilities(model, records, ("record_id",)).collect()}
    sums = shap.groupBy("record_id", "label").agg(F.sum("value").alias("s"), F.first("base_value").alias("b")).collect()
    assert len(sums) == 3 * metrics.NUM_CLASSES
    for r in sums:
        assert r.b + r.s == pytest.approx(probs[r.record_id][r.label], abs=1e-6)


def nodes_of(model):
    """The fitted trees as {tree: {id: node}}, from the form in which a forest is saved."""
    path = tempfile.mkdtemp(prefix="ecglake-model-test-") + "/forest"
    model.stages[-1].write().save(path)
    trees = {}
    for r in SparkSession.active().read.parquet(f"{path}/data").collect():
        trees.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]
    return trees


def expected_class(tree, node, x, known, label):
    """Chance of a class with some features known: other splits average both branches by training weight."""
    total = sum(node["impurityStats"])
    if node["leftChild"] < 0:
        return node["impurityStats"][label] / total
    split = node["split"]
    sides = [tree[node["leftChild"]], tree[node["rightChild"]]]
    if split["featureIndex"] in known:
        side = sides[int(x[split["featureIndex"]] > split["leftCategoriesOrThreshold"][0])]
        return expected_class(tree, side, x, known, label)
    return sum(sum(s["impurityStats"]) / total * expected_class(tree, s, x, known, label) for s in sides)


def brute_values(game, d):
    """Shapley values as the mean gain over all orders of the features."""
    orders = list(permutations(range(d)))
    gains = [0.0] * d
    for order in orders:
        for k, f in enumerate(order):
            gains[f] += game(frozenset(order[: k + 1])) - game(frozenset(order[:k]))
    return [g / len(orders) for g in gains]


def test_values_equal_brute_force(spark, learnable):
    """With and without background rows, on three features and small trees."""
    names = ("mean_hr", "min_hr", "age")
    model = forest.fit(learnable, names, n_estimators=4, max_depth=4)
    trees = nodes_of(model)
    records = learnable.where(F.col("record_id").isin("p001", "p010", "p047"))
    background = learnable.orderBy("record_id").limit(5)
    inputs = lambda rows: {r.record_id: r.features for r in PipelineModel(stages=model.stages[:-1]).transform(rows).collect()}
    xs, others = inputs(records), inputs(background)
    every = frozenset(range(3))
    for rows in (None, background):
        got = {(r.record_id, r.label, r.feature): (r.value, r.base_value) for r in tree_values.shapley_values(model, records, names, rows).collect()}
        assert len(got) == 3 * metrics.NUM_CLASSES * 3
        for key, x in xs.items():
            for label in (0, 1, 2):
                def game(known):
                    if rows is None:
                        return sum(expected_class(t, t[0], x, known, label) for t in trees.values()) / len(trees)
                    mixed = [[x[f] if f in known else o[f] for f in range(3)] for o in others.values()]
                    return sum(expected_class(t, t[0], m, every, label) for t in trees.values() for m in mixed) / len(trees) / len(mixed)
                for f, value in enumerate(brute_values(game, 3)):
                    assert got[key, label, names[f]] == (pytest.approx(value, abs=1e-9), pytest.approx(game(frozenset()), abs=1e-9))
