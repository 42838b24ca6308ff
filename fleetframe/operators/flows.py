"""Flow analytics over a packet table.

A flow is the directed (source, destination) pair inside one capture, with
no timeout.  The inter-arrival time of a packet is its time minus the time
of the flow's previous packet (ordered by time, then packet id).

The previous-packet lookup and the exact quartiles both go through
:mod:`fleetframe.operators.ordered`, which cuts a flow holding a large share
of all packets into ordered ranges; every other statistic is one
map-side-combined ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.stats import entropy_of_counts, sample_kurt, sample_skew
from fleetframe.operators.ordered import exact_quantiles, previous_in_order

FLOW = ["capture", "src", "dst"]

#: Bin edges of packet sizes (bytes) and inter-arrival times (seconds).
SIZE_EDGES = [0, 128, 256, 512, 1024, 1514, 9000, 1e9]
IAT_EDGES = [0, 1e-4, 1e-3, 0.01, 0.1, 1.0, 10.0, 1e9]

STATS = ["mean", "std", "min", "max", "median", "p25", "p75", "skew", "kurt"]


def with_gaps(packets: DataFrame, time: str = "time", order_tie: str = "packet_id") -> DataFrame:
    """Add ``iat`` (null for the first packet of a flow)."""
    prev = previous_in_order(packets, FLOW, [time, order_tie], time, "_prev_time")
    return prev.withColumn("iat", F.col(time) - F.col("_prev_time")).drop("_prev_time")


def _moments(prefix: str, x) -> list:
    return [F.avg(x).alias(f"{prefix}_mean"), F.stddev_samp(x).alias(f"{prefix}_std"),
            F.min(x).cast("double").alias(f"{prefix}_min"), F.max(x).cast("double").alias(f"{prefix}_max"),
            sample_skew(x).alias(f"{prefix}_skew"), sample_kurt(x).alias(f"{prefix}_kurt")]


def _quartiles(gapped: DataFrame, value: str, prefix: str) -> DataFrame:
    q = exact_quantiles(gapped.select(*FLOW, F.col(value).cast("double").alias(value)), FLOW, value,
                        {f"{prefix}_median": 0.5, f"{prefix}_p25": 0.25, f"{prefix}_p75": 0.75})
    return q.drop("n")


def flow_stats(gapped: DataFrame, min_packets: int = 1, with_duration: bool = False) -> DataFrame:
    """Packets, bytes and the nine statistics of size and inter-arrival time
    per flow; statistics still null (a flow without gaps) are 0.  With
    ``with_duration`` a ``duration`` column (sum of the gaps) is added."""
    base = (gapped.groupBy(*FLOW)
            .agg(F.count(F.lit(1)).alias("packets"), F.sum("length").cast("long").alias("bytes"),
                 F.coalesce(F.sum("iat"), F.lit(0.0)).alias("duration"),
                 *_moments("size", F.col("length").cast("double")), *_moments("iat", F.col("iat"))))
    if min_packets > 1:
        base = base.filter(F.col("packets") >= min_packets)
    quart = (_quartiles(gapped, "length", "size")
             .join(_quartiles(gapped, "iat", "iat"), FLOW, "full_outer"))
    joined = base.join(quart, FLOW, "left")
    cols = [f"{v}_{s}" for v in ("size", "iat") for s in STATS]
    extra = ["duration"] if with_duration else []
    return joined.select(*FLOW, "packets", "bytes", *extra,
                         *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def _bin_counts(x, edges: list[float], prefix: str) -> list:
    return [F.count_if((x >= F.lit(lo)) & (x < F.lit(hi))).alias(f"{prefix}_c{i}")
            for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))]


def flow_histograms(gapped: DataFrame) -> DataFrame:
    """Seven bin counts, shares and entropy of size and inter-arrival time per flow."""
    counts = gapped.groupBy(*FLOW).agg(*_bin_counts(F.col("length").cast("double"), SIZE_EDGES, "size"),
                                       *_bin_counts(F.col("iat"), IAT_EDGES, "iat"))
    out = []
    for v, edges in (("size", SIZE_EDGES), ("iat", IAT_EDGES)):
        c = [F.col(f"{v}_c{i}") for i in range(len(edges) - 1)]
        total = sum(c[1:], c[0])
        out += [x for x in c]
        out += [F.when(total > 0, ci / total).otherwise(F.lit(0.0)).alias(f"{v}_share{i}") for i, ci in enumerate(c)]
        out.append(entropy_of_counts(c).alias(f"{v}_entropy"))
    return counts.select(*FLOW, *out)


def flow_ratios(stats: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Rates, variation, spread and burstiness of each flow from its
    statistics (which must carry ``duration``)."""
    c = F.col
    duration = c("duration")
    rows = stats.select(
        *FLOW,
        duration.alias("duration"),
        (c("packets") / (duration + eps)).alias("pkt_rate"),
        (c("bytes") / (duration + eps)).alias("byte_rate"),
        (c("size_std") / (c("size_mean") + eps)).alias("size_cv"),
        (c("iat_std") / (c("iat_mean") + eps)).alias("iat_cv"),
        (c("size_max") - c("size_min")).alias("size_range"),
        (c("size_p75") - c("size_p25")).alias("size_iqr"),
        (c("size_mean") / (c("size_max") + eps)).alias("size_mean_max"),
        ((c("iat_std") - c("iat_mean")) / (c("iat_std") + c("iat_mean") + eps)).alias("burstiness"))
    return rows.select("*", F.log1p(F.greatest(F.lit(0.0), c("byte_rate"))).alias("log_byte_rate"),
                       F.sqrt(F.greatest(F.lit(0.0), c("pkt_rate")) + 1).alias("sqrt_pkt_rate"))


#: Keyword rules on the lower-cased capture name, first match wins.
LABEL_RULES = [("chat", ["chat"]), ("email", ["email"]), ("audio", ["audio"]), ("video", ["video"]),
               ("file_transfer", ["ftp", "file", "bittorrent"])]
DEFAULT_LABEL = "other"


def label_from_name(name) -> F.Column:
    lower = F.lower(name)
    expr = None
    for label, words in LABEL_RULES:
        cond = None
        for w in words:
            cond = lower.contains(w) if cond is None else cond | lower.contains(w)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_LABEL))


def capture_labels(packets: DataFrame) -> DataFrame:
    return (packets.groupBy("capture").agg(F.count(F.lit(1)).alias("packets"))
            .select("capture", label_from_name(F.col("capture")).alias("label"),
                    F.lower(F.col("capture")).startswith("vpn").alias("vpn"), "packets"))


#: Columns that receive log1p and sqrt(x + 1) transforms in the feature table.
TRANSFORMED = ["bytes", "duration", "packets", "pkt_rate", "byte_rate", "size_mean", "iat_mean",
               "size_range", "iat_range", "size_iqr", "iat_iqr"]


def flow_features(stats: DataFrame, hists: DataFrame, eps: float = 1e-6) -> DataFrame:
    """The 88 numeric features of a flow: 20 statistics, 30 histogram
    columns, 16 derived measures and 22 log and square-root transforms."""
    c = F.col
    joined = stats.join(hists, FLOW, "left").withColumn("duration", F.greatest(c("duration"), F.lit(0.0)))
    duration = c("duration")
    derived = joined.select(
        "*",
        (c("packets") / (duration + eps)).alias("pkt_rate"),
        (c("bytes") / (duration + eps)).alias("byte_rate"),
        (c("bytes") / (c("packets") + eps)).alias("bytes_per_packet"),
        (c("size_std") / (c("size_mean") + eps)).alias("size_cv"),
        (c("iat_std") / (c("iat_mean") + eps)).alias("iat_cv"),
        F.greatest(c("size_max") - c("size_min"), F.lit(0.0)).alias("size_range"),
        F.greatest(c("iat_max") - c("iat_min"), F.lit(0.0)).alias("iat_range"),
        F.greatest(c("size_p75") - c("size_p25"), F.lit(0.0)).alias("size_iqr"),
        F.greatest(c("iat_p75") - c("iat_p25"), F.lit(0.0)).alias("iat_iqr"),
        (c("size_mean") / (c("size_max") + eps)).alias("size_norm"),
        (c("iat_mean") / (c("iat_max") + eps)).alias("iat_norm"),
        (c("iat_max") / (c("iat_mean") + eps)).alias("iat_burst"),
        (c("size_max") / (c("size_mean") + eps)).alias("size_burst"),
        (c("size_mean") / (c("iat_mean") + eps)).alias("size_per_iat"))
    derived = derived.withColumn("bytes_per_iat_iqr", c("bytes") / (c("iat_iqr") + eps))
    transforms = []
    for name in TRANSFORMED:
        floored = F.greatest(F.lit(0.0), c(name).cast("double"))
        transforms += [F.log1p(floored).alias(f"log_{name}"), F.sqrt(floored + 1).alias(f"sqrt_{name}")]
    return derived.select("*", *transforms)


def feature_names(df: DataFrame) -> list[str]:
    """The numeric feature columns of a flow feature table, in table order."""
    return [f for f in df.columns if f not in (*FLOW, "label", "vpn")]
