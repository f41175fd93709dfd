"""Member segmentation in standardized recency, frequency and spend space.

* ``standardize`` - z-scores with the population deviation (a constant column
  gives 0), from one aggregate.
* ``assign_nearest`` - the nearest of given centres, exact ties to the lowest id,
  as a row-level expression: no join, no shuffle.
* ``fit_kmeans`` - K-Means from several seeded starts, keeping the lowest total squared
  distance: every member sits in the cluster of its nearest centre and each centre is its
  cluster's mean.
* ``segment_count_choice`` - the same for several numbers of segments, to choose one.
* ``name_segments`` - clusters named Hibernating .. Champions by ascending mean
  RFM score. The cluster summary has one row per cluster, so it is the only thing
  brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.operators.bands import zscore_expr
from retainlens.operators.kmeans import fit_clusters

RFM_RAW_COLUMNS = ["recency_days", "frequency_annual", "monetary_annual"]
Z_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]

# Segment names, from the lowest mean RFM score to the highest.
SEGMENT_NAMES = ["Hibernating", "At Risk", "Potential", "Loyal", "Champions"]

# Five fixed centres in (z_recency, z_frequency, z_monetary) space: a deterministic
# stand-in for a K-Means fit, used where results must be reproducible exactly.
REFERENCE_CENTRES = [
    (2.0, -1.2, -1.0),
    (0.0, -0.5, -0.5),
    (-0.5, 0.0, 0.0),
    (-0.5, 0.8, 0.8),
    (-0.7, 2.0, 2.0),
]

# K-Means settings: clusters, seeded starts, iteration cap and base seed.
KMEANS_K = 5
KMEANS_STARTS = 10
KMEANS_MAX_ITER = 300
KMEANS_SEED = 42


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardize(df: DataFrame, columns: Sequence[str] = tuple(RFM_RAW_COLUMNS),
                outputs: Sequence[str] = tuple(Z_COLUMNS)) -> DataFrame:
    """Add z-score columns: (value - mean) / population deviation; 0 when constant."""
    moments = column_moments(df, columns)
    for c, out in zip(columns, outputs):
        mean, std = moments[c]
        df = df.withColumn(out, zscore_expr(F.col(c), mean, std))
    return df


def nearest_centre_expr(points: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Id of the centre at the smallest Euclidean distance; exact ties go to the lowest id."""
    candidates = []
    for cid, centre in enumerate(centres):
        dist = None
        for p, c in zip(points, centre):
            term = (p - F.lit(float(c))) * (p - F.lit(float(c)))
            dist = term if dist is None else dist + term
        candidates.append(F.struct(dist.alias("d"), F.lit(cid).alias("id")))
    return F.array_min(F.array(*candidates))["id"].cast("int")


def assign_nearest(points: DataFrame, centres: Sequence[Sequence[float]] = tuple(REFERENCE_CENTRES),
                   z_cols: Sequence[str] = tuple(Z_COLUMNS), out_col: str = "cluster") -> DataFrame:
    """Add the id of the nearest centre to each point."""
    return points.withColumn(out_col, nearest_centre_expr([F.col(c) for c in z_cols], centres))


def cluster_summary(assigned: DataFrame, cluster_col: str = "cluster",
                    score_col: str = "RFM_Score") -> DataFrame:
    """Members and mean RFM score per cluster."""
    return (assigned.groupBy(cluster_col)
            .agg(F.count(F.lit(1)).alias("members"),
                 F.avg(F.col(score_col).cast("double")).alias("mean_rfm")))


def segment_name_map(summary_rows: Sequence, names: Sequence[str] = tuple(SEGMENT_NAMES),
                     cluster_col: str = "cluster") -> dict[int, str]:
    """Cluster id -> name by ascending mean RFM score, lower id first on equal means."""
    ordered = sorted(summary_rows, key=lambda r: (r["mean_rfm"], r[cluster_col]))
    if len(ordered) > len(names):
        raise ValueError(f"{len(ordered)} clusters but only {len(names)} segment names")
    return {r[cluster_col]: names[i] for i, r in enumerate(ordered)}


def name_lookup(col: Column, mapping: dict[int, str]) -> Column:
    """Map a cluster id to its name with a literal map; unknown ids give null."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs += [F.lit(int(k)), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def name_segments(assigned: DataFrame, names: Sequence[str] = tuple(SEGMENT_NAMES),
                  cluster_col: str = "cluster") -> tuple[DataFrame, DataFrame]:
    """Add ``segment`` to member rows; also return the per-cluster naming table."""
    summary = cluster_summary(assigned, cluster_col)
    mapping = segment_name_map(summary.collect(), names, cluster_col)
    named = assigned.withColumn("segment", name_lookup(F.col(cluster_col), mapping))
    naming = summary.withColumn("segment", name_lookup(F.col(cluster_col), mapping))
    return named, naming


def fit_kmeans(points: DataFrame, k: int = KMEANS_K, starts: int = KMEANS_STARTS,
               max_iter: int = KMEANS_MAX_ITER, seed: int = KMEANS_SEED,
               z_cols: Sequence[str] = tuple(Z_COLUMNS)) -> tuple[list[tuple[float, ...]], float]:
    """The centres of the best of ``starts`` K-Means fits and their total squared distance.

    With fewer than ``k`` distinct points there is one centre for each.
    """
    fits = fit_clusters(points, z_cols, [k], starts, seed, max_iter)
    if not fits:
        distinct = points.select(*z_cols).distinct().limit(k).collect()
        return sorted(tuple(map(float, row)) for row in distinct), 0.0
    return [tuple(map(float, centre)) for centre in fits[k].centres], fits[k].cost


def segment_count_choice(points: DataFrame, ks: Sequence[int] = tuple(range(2, 9)),
                         starts: int = KMEANS_STARTS, max_iter: int = KMEANS_MAX_ITER,
                         seed: int = KMEANS_SEED,
                         z_cols: Sequence[str] = tuple(Z_COLUMNS)) -> DataFrame:
    """Size, centre and squared distances of every cluster, for each number of clusters.

    All numbers are fitted in the same passes over the points. A number above that of
    distinct points has no rows.
    """
    fits = fit_clusters(points, z_cols, ks, starts, seed, max_iter)
    rows = [(k, cluster, int(fit.members[cluster]), *map(float, fit.centres[cluster]),
             float(fit.within_ss[cluster])) for k, fit in fits.items() for cluster in range(k)]
    return points.sparkSession.createDataFrame(
        rows, "k int, cluster int, members long, c_recency double, c_frequency double, "
              "c_monetary double, within_ss double")


def centre_table(assigned: DataFrame, centres: Sequence[Sequence[float]], naming: DataFrame,
                 cluster_col: str = "cluster") -> DataFrame:
    """Per cluster: size, centre in z space and in original units, mean RFM score, name."""
    stats = assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("members"),
        *[F.avg(c).alias(f"c_{c[2:]}") for c in Z_COLUMNS],
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency_annual").cast("double")).alias("avg_frequency"),
        F.avg("monetary_annual").alias("avg_monetary"))
    names = naming.select(cluster_col, "mean_rfm", "segment")
    return (stats.join(F.broadcast(names), cluster_col, "left")
            .select(cluster_col, "members", "c_recency", "c_frequency", "c_monetary",
                    "avg_recency", "avg_frequency", "avg_monetary", "mean_rfm", "segment"))
