"""Bronze layer storage for raw JSON lines."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
)

from lakeferry.errors import CommitError
from lakeferry.functions.paths import relative_folder
from lakeferry.operators.reuse import materialize
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.text_files import (
    OBJECT_LINE_SCHEMA,
    percent_decoded,
    read_objects,
    with_line_numbers,
)
from lakeferry.storage.files import Folder, ensure_min_partitions, unique_name
from lakeferry.storage.journal import Journal
from lakeferry.storage.objects import escape_path, put_objects
from lakeferry.storage.table import Table

CATALOG = "catalog"

# Rewritten objects and their lineage are processed in chunks of this many lines, regardless of object size.
LINES_PER_CHUNK = 1024
_LINES_PER_TASK = 200_000


class Bronze:
    """The bronze layer of a lake, with each dataset identified by its path prefix.

    Objects are stored at LAKE/STORE/OBJECT_PATH. STORE is an empty string until a reset or rewrite, such as a
    compaction, assigns the dataset a new store in a single commit. The latest file in LAKE/catalog/ maps prefixes
    to `stores`, resolved by longest prefix match, and lists the directories `superseded` by that commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._journal = Journal(spark, self._root / CATALOG)
        self._lock = threading.Lock()

    def exists(self) -> bool:
        """Return whether any dataset has ever been ingested, copied or reset in this lake."""
        return self._journal.version() > 0

    def home(self, prefix: str) -> str:
        """Return the directory containing the dataset's topic, state, checkpoints and ledgers."""
        return (self._root / self._catalog()["homes"].get(prefix, "")).rstrip("/")

    def location(self, prefix: str) -> str:
        """Return the directory containing all of the dataset's current data."""
        return self._root / (
            _resolve_store(self._catalog(), prefix) + escape_path(prefix)
        )

    def reset(self, prefix: str) -> list[str]:
        """Atomically reset a dataset's data, topic, state and checkpoints. Return the superseded data directories."""
        with self._changing() as catalog:
            home_dir = f"reloads/{unique_name('home')}/"
            catalog["homes"][prefix], catalog["resets"][prefix] = (
                home_dir,
                datetime.now(timezone.utc).isoformat(),
            )
            self._move(catalog, prefix, home_dir)
        return catalog["superseded"]

    def last_reset(self, prefix: str) -> datetime | None:
        reset_at = self._catalog()["resets"].get(prefix)
        return datetime.fromisoformat(reset_at) if reset_at else None

    def lines(self, prefix: str = "") -> DataFrame:
        """Read the current lines under a prefix in the `read_objects` schema, with paths relative to the lake root."""
        scans = list(self._scans(prefix))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_local_dataframe(self.spark, [], OBJECT_LINE_SCHEMA)
        )

    def numbered_lines(
        self, prefix: str = "", objects: DataFrame | None = None
    ) -> DataFrame:
        """Read lines as object_path, line_no, line, landed_at and `origin` (lineage that is stable across rewrites).

        If `objects` is given, only lines with a matching `object_path` are numbered and returned.
        """

        def filter_objects(df: DataFrame) -> DataFrame:
            return (
                df if objects is None else df.join(objects, "object_path", "left_semi")
            )

        lines = with_line_numbers(
            self.lines(prefix), "object_bytes", prepare=filter_objects
        )
        origin_tables = (
            self._origins(store)
            for store in set(_get_stores_under_prefix(self._catalog(), prefix).values())
        )
        if origin_dfs := [table.read() for table in origin_tables if table.exists()]:
            version_columns = ["object_path", "object_bytes"]
            chunks = filter_objects(
                reduce(DataFrame.unionByName, map(_chunk_origins, origin_dfs))
            )
            exploded = chunks.dropDuplicates([*version_columns, "lines_before"]).select(
                "*", posexplode("origins")
            )
            origins = exploded.selectExpr(
                *version_columns, "lines_before + pos + 1 AS line_no", "col"
            )
            join_keys = [*version_columns, "line_no"]
            num_tasks = sum(map(_count_lines, origin_dfs)) / _LINES_PER_TASK
            # Force a sort-merge join: origins compress so well that Spark would otherwise broadcast one row per line.
            joined = ensure_min_partitions(lines, num_tasks, *join_keys).join(
                ensure_min_partitions(origins, num_tasks, *join_keys).hint("merge"),
                join_keys,
                "left",
            )
            lines = joined.withColumn("origin", coalesce("col", line_origin(lines)))
        return lines.select(
            "object_path",
            "line_no",
            "line",
            "landed_at",
            line_origin(lines).alias("origin"),
        )

    def put(self, prefix: str, objects: DataFrame) -> DataFrame:
        """Add objects to a dataset; see `put_objects`."""
        if not any(map(prefix.startswith, self._catalog()["stores"])):
            with self._changing() as catalog:
                catalog["stores"].setdefault(prefix, "")
        return put_objects(
            objects, self._root / _resolve_store(self._catalog(), prefix)
        )

    def rewrite(
        self, prefix: str, lines: DataFrame, expected_counts: DataFrame
    ) -> DataFrame:
        """Replace all data under a prefix with `lines`, which must include `origin` and the new `object_path`.

        `expected_counts` holds the `line_count` per `folder`. The rewrite is committed only if the new files
        match these counts and the prefix is either empty or has the same total line count.
        Returns the `describe_folders` statistics for the new files.
        """
        store = f"rewrites/{unique_name('lines')}/"
        self._root.create(store + escape_path(prefix))
        line_count = expected_counts.agg(F.sum("line_count")).first()[0] or 0
        self._origins(store).append(
            put_objects(_chunk_lines(lines, line_count), self._root / store)
        )

        folder_stats = materialize(describe_folders(self._read(store, prefix)))
        comparison = folder_stats.join(
            expected_counts.selectExpr("folder", "line_count AS expected"),
            "folder",
            "full",
        )
        total_lines, mismatch_count = comparison.agg(
            F.sum("line_count"), expr("count_if(NOT line_count <=> expected)")
        ).first()
        if mismatch_count or self.lines(prefix).count() not in (0, total_lines):
            raise CommitError(
                f"the files in {self._root / store} don't hold the expected lines; nothing was replaced"
            )
        with self._changing() as catalog:
            self._move(catalog, prefix, store)
        return folder_stats

    def replace_objects(
        self, prefix: str, lines: DataFrame, line_count: int | None = None
    ) -> None:
        """Overwrite objects in place with `lines`, atomically per object. Rows with a null `line` are omitted.

        `lines` must no longer read from the objects being replaced. Lineage is versioned by object size
        and written first, so it is available for both old and new objects after an interruption. Passing
        `line_count` avoids the count otherwise needed to choose the number of tasks.
        """
        store = _resolve_store(self._catalog(), prefix)
        chunks = _chunk_lines(lines, line_count or lines.count())
        self._origins(store).append(chunks.drop("lines"))
        put_objects(chunks.drop("origins"), self._root / store, replace=True).count()

    def _scans(self, prefix: str) -> Iterator[DataFrame]:
        stores = _get_stores_under_prefix(self._catalog(), prefix)
        for store_prefix, store in stores.items():
            if self._root.exists(store + escape_path(store_prefix)):
                scan = self._read(store, store_prefix)
                for other_prefix in stores.keys() - {store_prefix}:
                    scan = (
                        scan.filter(~col("object_path").startswith(other_prefix))
                        if other_prefix.startswith(store_prefix)
                        else scan
                    )
                yield scan

    def _read(self, store: str, prefix: str) -> DataFrame:
        objects = read_objects(
            self.spark, self._root / (store + escape_path(prefix)), escape_path(prefix)
        )
        return objects.withColumn("object_path", percent_decoded(col("object_path")))

    def _origins(self, store: str) -> Table:
        return Table(self.spark, self._root / f"{store}_origins")

    def _move(self, catalog: dict, prefix: str, store: str) -> None:
        superseded_stores = _get_stores_under_prefix(catalog, prefix)
        catalog["superseded"] = [
            self._root / (old_store + escape_path(store_prefix))
            for store_prefix, old_store in superseded_stores.items()
        ]
        retained_stores = {
            store_prefix: old_store
            for store_prefix, old_store in catalog["stores"].items()
            if store_prefix not in superseded_stores
        }
        catalog["stores"] = retained_stores | {prefix: store}

    def _catalog(self) -> dict:
        return {
            "version": 0,
            "stores": {},
            "homes": {},
            "resets": {},
        } | self._journal.read()

    @contextmanager
    def _changing(self) -> Iterator[dict]:
        """Yield the catalog for editing and commit it on successful exit."""
        with self._lock:
            catalog = self._catalog() | {"superseded": []}
            yield catalog
            self._journal.commit(
                catalog | {"version": catalog["version"] + 1}, after=catalog["version"]
            )


def line_origin(lines: DataFrame) -> Column:
    """Return each line's lineage: its original ingestion time, path and line number. Sorts in ingestion order."""
    return (
        col("origin")
        if "origin" in lines.columns
        else struct("landed_at", "object_path", "line_no")
    )


def describe_folders(lines: DataFrame) -> DataFrame:
    """Aggregate stored lines into `files`, `line_count` and `byte_count` per folder."""
    files = lines.groupBy("object_path", "object_bytes").count()
    return files.groupBy(relative_folder("object_path").alias("folder")).agg(
        count("*").alias("files"),
        F.sum("count").alias("line_count"),
        F.sum("object_bytes").alias("byte_count"),
    )


def _chunk_lines(lines: DataFrame, line_count: int) -> DataFrame:
    """Group each object's `lines` and `origins` into chunks for `put_objects`, in ingestion order."""
    window = Window.partitionBy("object_path").orderBy("origin", "line")
    position = count("line").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    object_bytes = F.sum(octet_length("line") + 1).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_lines = ensure_min_partitions(
        lines, line_count / _LINES_PER_TASK, "object_path"
    ).withColumns(
        {"position": position, "object_bytes": coalesce(object_bytes, lit(0))}
    )
    chunk_offset = expr(
        f"greatest(position - 1, 0) div {LINES_PER_CHUNK} * {LINES_PER_CHUNK} AS lines_before"
    )
    sorted_rows = expr(
        "sort_array(collect_list(struct(origin, line)) FILTER (WHERE line IS NOT NULL)) AS rows"
    )
    chunks = numbered_lines.groupBy("object_path", "object_bytes", chunk_offset).agg(
        sorted_rows
    )
    return chunks.withColumns(
        {"origins": col("rows.origin"), "lines": col("rows.line")}
    ).drop("rows")


def _chunk_origins(recorded: DataFrame) -> DataFrame:
    """Split stored origins into chunks. Rows without `lines_before` cover an entire object."""
    base_offset = (
        "coalesce(lines_before, 0)" if "lines_before" in recorded.columns else "0L"
    )
    chunk_starts = recorded.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(origins) - 1, 0), {LINES_PER_CHUNK})) AS cut",
    )
    chunk_exprs = (
        f"{base_offset} + cut AS lines_before",
        f"slice(origins, cut + 1, {LINES_PER_CHUNK}) AS origins",
    )
    return chunk_starts.selectExpr("object_path", "object_bytes", *chunk_exprs)


def _count_lines(recorded: DataFrame) -> int:
    return recorded.agg(F.sum(size("origins.line_no"))).first()[0] or 0


def _resolve_store(catalog: dict, prefix: str) -> str:
    return catalog["stores"].get(
        max(filter(prefix.startswith, catalog["stores"]), key=len, default=None), ""
    )


def _get_stores_under_prefix(catalog: dict, prefix: str) -> dict[str, str]:
    """Return a prefix-to-store mapping for `prefix` itself, if it has a store, and all prefixes nested under it."""
    nested_stores = {
        store_prefix: store
        for store_prefix, store in catalog["stores"].items()
        if store_prefix.startswith(prefix)
    }
    return (
        nested_stores | {prefix: _resolve_store(catalog, prefix)}
        if any(map(prefix.startswith, catalog["stores"]))
        else nested_stores
    )
