"""Network traffic: packet captures to flow features and traffic classes.

Packets are shuffled once by flow for the gap lookup; the statistics, bins
and quartiles are map-side-combined aggregates over that gapped table, so
the packet table is read once per job and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators import flows
from fleetframe.session import read_table

#: Flows with fewer packets carry no usable spread and are left out of training.
MIN_TRAINING_PACKETS = 3


def gapped_packets(spark: SparkSession, sf_dir: str) -> DataFrame:
    packets = read_table(spark, sf_dir, "packets").select("packet_id", "capture", "src", "dst", "time", "length")
    return flows.with_gaps(packets)


def traffic_flow_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flows.flow_stats(gapped_packets(spark, sf_dir), MIN_TRAINING_PACKETS)


def traffic_flow_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flows.flow_histograms(gapped_packets(spark, sf_dir))


def traffic_flow_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    stats = flows.flow_stats(gapped_packets(spark, sf_dir), MIN_TRAINING_PACKETS, with_duration=True)
    return flows.flow_ratios(stats)


def traffic_capture_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flows.capture_labels(read_table(spark, sf_dir, "packets"))


def labelled_features(spark: SparkSession, sf_dir: str, min_packets: int = 1) -> DataFrame:
    """One row per flow: key, label, VPN flag and the 88 features."""
    gapped = gapped_packets(spark, sf_dir)
    stats = flows.flow_stats(gapped, min_packets, with_duration=True)
    feats = flows.flow_features(stats, flows.flow_histograms(gapped))
    # the label is a function of the capture name, so no join is needed
    return feats.select(*flows.FLOW, flows.label_from_name(F.col("capture")).alias("label"),
                        F.lower(F.col("capture")).startswith("vpn").alias("vpn"),
                        *flows.feature_names(feats))


def traffic_flow_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return labelled_features(spark, sf_dir)


# ------------------------------------------------------------ classification

#: Weights of the forest, boosted and neural probabilities in the soft vote.
VOTE_WEIGHTS = (0.45, 0.45, 0.10)
SEED = 42


def split_by_capture(flows_df: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Split captures within each label (so no capture is on both sides) and
    carry the side to their flows as ``subset``.  Captures are ordered by a
    seeded hash; a label with n >= 2 captures sends max(1, floor(0.2 n)) of
    them to test, a label with a single capture trains on it."""
    from pyspark.sql import Window

    from fleetframe.operators import prep
    captures = flows_df.select("capture", "label").distinct()  # one row per capture file
    w = Window.partitionBy("label").orderBy(prep.seeded_hash(SEED, "capture"), "capture")
    n = F.count(F.lit(1)).over(Window.partitionBy("label"))
    n_test = F.when(n >= 2, F.greatest(F.lit(1), F.floor(n * test_share))).otherwise(F.lit(0))
    sides = captures.select("capture", F.when(F.row_number().over(w) <= n_test, F.lit("test"))
                            .otherwise(F.lit("train")).alias("subset"))
    return flows_df.join(sides, "capture")


def classification_report(pred: DataFrame, classes: list[str], label: str = "label", predicted: str = "predicted"):
    """Per-class precision, recall, F1 and support, then macro and weighted rows."""
    counts = {(r[label], r[predicted]): r["n"] for r in
              pred.groupBy(label, predicted).agg(F.count(F.lit(1)).alias("n")).collect()}  # classes squared
    rows = []
    for c in classes:
        tp = counts.get((c, c), 0)
        support = sum(v for (a, _), v in counts.items() if a == c)
        predicted_c = sum(v for (_, b), v in counts.items() if b == c)
        p = tp / predicted_c if predicted_c else 0.0
        r = tp / support if support else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        rows.append((c, p, r, f, support))
    total = sum(r[4] for r in rows)
    k = len(rows) or 1
    macro = tuple(sum(r[i] for r in rows) / k for i in (1, 2, 3))
    weighted = tuple(sum(r[i] * r[4] for r in rows) / total if total else 0.0 for i in (1, 2, 3))
    rows += [("macro", *macro, total), ("weighted", *weighted, total)]
    return rows, counts


def margin_probabilities(margins):
    """Class probabilities from the margins of one boosted model per class."""
    single = F.transform(margins, lambda m: 1 / (1 + F.exp(-2 * m)))
    return F.transform(single, lambda p: p / F.aggregate(single, F.lit(0.0), lambda a, x: a + x))


def traffic_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forest, one-vs-rest boosted trees and a small neural network on the
    flow features, combined by weighted soft vote; per-class report.  Writes
    the confusion matrix and the per-model and vote predictions."""
    from pyspark.ml.classification import (GBTClassifier, MultilayerPerceptronClassifier, OneVsRest,
                                           RandomForestClassifier)
    from pyspark.ml.functions import vector_to_array

    from fleetframe.operators import learners, prep
    from fleetframe.session import new_run_dir, write_and_reload
    run = new_run_dir(spark, "traffic_classification")
    feats = labelled_features(spark, sf_dir, MIN_TRAINING_PACKETS)
    names = flows.feature_names(feats)
    rows = split_by_capture(feats)
    classes = sorted(r["label"] for r in rows.select("label").distinct().collect())  # a handful of classes
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    rows = rows.withColumn("y", index[F.col("label")])
    train = rows.filter(F.col("subset") == "train")
    params = prep.fit_standard(train, names)
    rows = write_and_reload(learners.assemble(prep.apply_standard(rows, params), names)
                            .select(*flows.FLOW, "label", "y", "subset", "features"), f"{run}/rows")
    train, test = rows.filter(F.col("subset") == "train"), rows.filter(F.col("subset") == "test")
    k = len(classes)
    forest = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=100, seed=SEED,
                                    probabilityCol="p_forest", rawPredictionCol="r_forest",
                                    predictionCol="c_forest").fit(train)
    boosted = OneVsRest(classifier=GBTClassifier(maxIter=50, maxDepth=4, seed=SEED), featuresCol="features",
                        labelCol="y").fit(train)
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="y", layers=[len(names), 32, 16, max(k, 2)],
                                         maxIter=200, seed=SEED, probabilityCol="p_mlp",
                                         rawPredictionCol="r_mlp", predictionCol="c_mlp").fit(train)
    with_boost = (boosted.transform(forest.transform(test))
                  .withColumnRenamed("rawPrediction", "r_boost").withColumnRenamed("prediction", "c_boost"))
    scored = mlp.transform(with_boost)
    p_boost = margin_probabilities(vector_to_array(F.col("r_boost")))
    pf, pm = vector_to_array(F.col("p_forest")), vector_to_array(F.col("p_mlp"))
    wf, wb, wm = VOTE_WEIGHTS
    vote = F.zip_with(F.zip_with(pf, p_boost, lambda a, b: a * wf + b * wb), pm, lambda a, c: a + c * wm)
    first_max = F.array_position(vote, F.array_max(vote)) - 1
    names_arr = F.array(*[F.lit(c) for c in classes])
    out = scored.select(*flows.FLOW, "label", F.element_at(names_arr, F.col("c_forest").cast("int") + 1).alias("forest"),
                        F.element_at(names_arr, F.col("c_boost").cast("int") + 1).alias("boosted"),
                        F.element_at(names_arr, F.col("c_mlp").cast("int") + 1).alias("neural"),
                        F.element_at(names_arr, first_max.cast("int") + 1).alias("predicted"))
    out = write_and_reload(out, f"{run}/predictions")
    report, counts = classification_report(out, classes)
    spark.createDataFrame([(a, b, n) for (a, b), n in counts.items()], "actual string, predicted string, n bigint") \
        .write.parquet(f"{run}/confusion")
    return spark.createDataFrame(report, "class string, precision double, recall double, f1 double, support bigint")
