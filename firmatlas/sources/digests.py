"""Change detection for the rows of each dump file, independent of storage layout and row order."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.layouts import SCHEMAS
from firmatlas.operators.columns import union_all
from firmatlas.sources.tables import Tables

_HEX_DIGITS = 15
_MODULUS = 16**_HEX_DIGITS

# Maps each folder of a table's part files to its "listing" hash and, under "files", the row count and digest of each
# dump file in it. This is plain JSON, which jobs store with their results.
TableState = dict[str, dict]


def rows_digest(table: str) -> Column:
    """Return an aggregate that sums the 60-bit hashes of a table's rows, modulo 2**60. Null and '' hash the same.

    A sum is order-independent, supports partial aggregation and, unlike XOR, detects duplicate rows.
    """
    values_sql = ", ".join(
        f"ifnull(string({column.split()[0]}), '')"
        for column in SCHEMAS[table].split(", ")
    )
    # Dump files are Latin-1, so no value contains the separator.
    row_hash = (
        f"bigint(conv(left(md5(concat_ws('␟', {values_sql})), {_HEX_DIGITS}), 16, 10))"
    )
    return F.expr(f"bigint(sum(cast({row_hash} AS decimal(20, 0))) % {_MODULUS})")


def hash_file_listings(
    source: Tables, table_names: Collection[str]
) -> dict[str, dict[str, int]]:
    """Hash the part files' names, sizes and modification times per table and folder, without reading any rows."""
    reader = source.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_hash = F.xxhash64("_metadata.file_name", "length", "modificationTime").alias(
        "part"
    )
    part_files = union_all(
        reader.load(source.path(name)).select(
            F.lit(name).alias("name"), _parent_folder_column(), file_hash
        )
        for name in table_names
    )
    listing_hashes = {name: {} for name in table_names}
    for name, folder, listing_hash in (
        part_files.groupBy("name", "folder").agg(F.bit_xor("part")).collect()
    ):
        listing_hashes[name][folder] = listing_hash
    return listing_hashes


def compute_table_states(
    source: Tables,
    table_names: Collection[str],
    previous_states: Iterable[Mapping[str, TableState]] = (),
) -> dict[str, TableState]:
    """Compute the tables' current states, scanning only folders whose listing hash is not in ``previous_states``."""
    dfs = {name: source[name] for name in table_names}
    cached_entries = {
        (name, folder, entry["listing"]): entry
        for states in previous_states
        for name, state in states.items()
        for folder, entry in state.items()
    }
    states = {name: {} for name in table_names}
    folders_to_scan = defaultdict(list)
    for name, folder_hashes in hash_file_listings(source, table_names).items():
        for folder, listing_hash in folder_hashes.items():
            states[name][folder] = cached_entries.get(
                (name, folder, listing_hash), {"listing": listing_hash, "files": {}}
            )
            if (name, folder, listing_hash) not in cached_entries:
                folders_to_scan[name].append(folder)

    def compute_digests(name: str) -> DataFrame:
        uncached_df = dfs[name].filter(
            _parent_folder_column().isin(folders_to_scan[name])
        )
        by_file = uncached_df.groupBy(
            F.lit(name).alias("name"), _parent_folder_column(), "source_file"
        )
        return by_file.agg(F.count("*"), rows_digest(name).alias("digest"))

    for name, folder, dump_file, *count_and_digest in (
        union_all(map(compute_digests, folders_to_scan)).collect()
        if folders_to_scan
        else []
    ):
        states[name][folder]["files"][dump_file] = count_and_digest
    return states


def get_file_digests(state: TableState) -> dict[str, list[int]]:
    """Return the row count and digest of each dump file of a table."""
    totals = defaultdict(lambda: [0, 0])
    for entry in state.values():
        for name, (n_rows, digest) in entry["files"].items():
            totals[name] = [
                totals[name][0] + n_rows,
                (totals[name][1] + digest) % _MODULUS,
            ]
    return dict(totals)


def find_changed_files(before: TableState, after: TableState) -> dict[str, str]:
    """Map each dump file whose rows differ between two states to "added", "removed" or "changed"."""
    old = get_file_digests(before)
    new = get_file_digests(after)
    changed_files = sorted(name for name in old | new if old.get(name) != new.get(name))
    return {
        name: (
            "added" if name not in old else "removed" if name not in new else "changed"
        )
        for name in changed_files
    }


def _parent_folder_column() -> Column:
    return F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
