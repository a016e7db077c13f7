"""Point text file jobs: load raw point lines, quarantine bad ones, cluster each landing
folder, and write point sets back out as text.

Input ``point_lines``: one row per physical line of headerless comma-separated point
files (file_path, line_no, line). Output of writing: one folder of text part files
per point set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.vectors import format_point_line, usable_vector
from cairn.operators import kmeans as km
from cairn.operators import point_text as pt
from cairn.session import scratch_path, written, written_to
from cairn.sources.files import write_text_lines
from cairn.sources.tables import read_table

FOLDER_K = 3
FOLDER_MAX_ITER = 10


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "point_lines").select("file_path", "line_no", "line")


def ingest_point_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid point lines as typed points: file_path, line_no, row_index, x, dims, label.

    Writes them to ``out_dir/points`` and the other lines, each with its reason, to
    ``out_dir/rejected``; without ``out_dir``, below a fresh folder under the session's
    checkpoint folder.
    """
    out = out_dir or scratch_path(spark, "point-lines")
    classified = written(pt.classify_lines(_lines(spark, base_dir)), "classified-lines")
    written_to(pt.rejected_lines(classified), f"{out}/rejected")
    return written_to(pt.valid_points(classified), f"{out}/points")


def point_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty lines that cannot be loaded, each with its first failing reason."""
    return pt.rejected_lines(pt.classify_lines(_lines(spark, base_dir)))


def load_point_files(spark: SparkSession, path: str, has_label: bool = True) -> tuple[DataFrame, DataFrame]:
    """Raw headerless point files under ``path`` as (typed points, rejected lines)."""
    from cairn.sources.files import read_point_text
    classified = pt.classify_lines(written(read_point_text(spark, path), "read-lines"), has_label)
    return pt.valid_points(classified, has_label), pt.rejected_lines(classified)


def cluster_folders(points: DataFrame, k: int = FOLDER_K, max_iter: int = FOLDER_MAX_ITER) -> DataFrame:
    """Lloyd k-means per folder over its valid lines of the folder's most frequent width,
    starting from the folder's first k lines by row_index; one row per folder and iteration."""
    spark = points.sparkSession
    with_folder = points.withColumn("folder", pt.folder_of(F.col("file_path")))
    widths = (
        with_folder.groupBy("folder", "dims").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("folder").agg(F.max(F.struct("_c", "dims")).alias("_m"))
        .select("folder", F.col("_m.dims").alias("_w"))
    )
    used = with_folder.join(widths, "folder").where(F.col("dims") == F.col("_w"))
    # Folder ids: a numbering of the distinct folder names (one row per folder).
    folders = used.select("folder").distinct().withColumn(
        "grp", F.dense_rank().over(Window.orderBy("folder")).cast("bigint"))
    # Parsed once: the first-k draw and every iteration read the same keyed points.
    keyed = used.join(folders, "folder").select("grp", "folder", "row_index", "x").persist()
    try:
        first = (
            keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("grp").orderBy("row_index")))
            .where(F.col("_rn") <= k)
            .select("grp", "folder", (F.col("_rn") - 1).cast("int").alias("cluster"), "x")
            .collect()
        )
        init: dict = {}
        names: dict = {}
        for r in first:
            init.setdefault((r["grp"], 0), {})[r["cluster"]] = list(r["x"])
            names[r["grp"]] = r["folder"]
        init = {key: c for key, c in init.items() if len(c) == k}
        result = km.lloyd(keyed.select("grp", "x"), init, max_iter, group_col="grp")
    finally:
        keyed.unpersist()
    folder_names = spark.createDataFrame(list(names.items()), "grp long, folder string")
    return (
        result.iteration_df(spark, "grp").join(folder_names, "grp")
        .select("folder", "iteration", "n_clusters", "intra_distance", "converged")
    )


def cluster_point_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing folder: Lloyd k-means (k 3, at most 10 iterations) distance per iteration."""
    return cluster_folders(ingest_point_lines(spark, base_dir))


def point_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable point as a text line: set_id, point_id, line (coordinates then label)."""
    sets = read_table(spark, base_dir, "point_sets").select("set_id", "dims")
    pts = read_table(spark, base_dir, "points").select("point_id", "set_id", "x", "label")
    return (
        pts.join(sets, "set_id").where(usable_vector(F.col("x"), F.col("dims")))
        .select("set_id", "point_id", format_point_line(F.col("x"), F.col("label")).alias("line"))
    )


def write_point_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the point sets as ``write_point_sets`` does, below ``out_dir`` or a fresh folder
    under the session's checkpoint folder; returns the lines, one row per usable point."""
    return write_point_sets(spark, base_dir, out_dir or scratch_path(spark, "point-files"))


def write_point_sets(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every point set as text part files under ``out_dir/set_id=<id>``; fails if it exists."""
    lines = written(point_file_lines(spark, base_dir), "point-lines")
    write_text_lines(lines, "line", out_dir, ["set_id"])
    return lines


# --------------------------------------------------------------------------- reference SQL

def _line_checks_sql() -> str:
    from cairn.functions.text import WHITESPACE_CLASS as ws
    return f"""
WITH l AS (SELECT file_path, line_no, line, regexp_replace(line, '\\r$', '') AS c FROM point_lines)
, k AS (SELECT *, row_number() OVER (ORDER BY file_path, line_no) - 1 AS row_index FROM l WHERE c <> '')
, f AS (SELECT *, list_transform(string_split(c, ','), lambda s: regexp_replace(s, '^{ws}+|{ws}+$', '', 'g'))
               AS fields FROM k)
, g AS (SELECT *, fields[1:len(fields) - 1] AS coords, CAST(len(fields) - 1 AS INT) AS n_coords FROM f)
, r AS (
  SELECT *, CASE
    WHEN regexp_replace(c, '^{ws}+|{ws}+$', '', 'g') = '' THEN 'blank'
    WHEN len(fields) < 2 THEN 'too_few_fields'
    WHEN list_bool_or(list_transform(coords, lambda s: s = '')) THEN 'empty_field'
    WHEN list_bool_or(list_transform(coords, lambda s: NOT regexp_full_match(s, '{pt.DECIMAL_PATTERN}')))
      THEN 'non_numeric'
    WHEN list_bool_or(list_transform(coords, lambda s: coalesce(isinf(TRY_CAST(s AS DOUBLE)), true)))
      THEN 'non_numeric'
  END AS pre FROM g)
, wc AS (SELECT file_path, n_coords, count(*) AS cnt FROM r WHERE pre IS NULL GROUP BY file_path, n_coords)
, w AS (SELECT file_path, n_coords AS width FROM (
          SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY cnt DESC, n_coords DESC) AS rn FROM wc)
        WHERE rn = 1)
, v AS (SELECT r.*, coalesce(pre, CASE WHEN n_coords <> w.width OR w.width IS NULL THEN 'wrong_width' END) AS reason
        FROM r LEFT JOIN w ON r.file_path = w.file_path)
"""


INGEST_POINT_LINES_SQL = _line_checks_sql() + """
SELECT file_path, line_no, row_index, list_transform(coords, lambda s: CAST(s AS DOUBLE)) AS x,
       n_coords AS dims, fields[len(fields)] AS label
FROM v WHERE reason IS NULL
"""

POINT_LINE_REJECTS_SQL = _line_checks_sql() + """
SELECT file_path, line_no, row_index, reason, line FROM v WHERE reason IS NOT NULL
"""
