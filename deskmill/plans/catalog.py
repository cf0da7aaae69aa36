"""A stored catalog of shard records: they are parsed once, and then searched and looked up any number of times.

Each update is one commit, which holds for its new shards

- ``records``: the searchable fields and the whole line of each record, in the order of a ``serial`` number,
- ``postings`` and ``pieces``: which records hold each piece of text, and how many (see ``operators.postings``),
- ``incidents``: each incident number's first record in each shard,

and in ``shards`` all that are served. Every table is sorted by the column that it is asked by and has a Bloom filter on
it. A request names the values that it needs in the scan's filter, so Parquet skips the other row groups and pages.

The last three tables are an *index*. A request has to look into each, so small ones are merged as they pile up. Records
are never written again.

A shard owns a run of serials, and a record is served only while ``shards`` lists its run. So withdrawing a shard writes
just that small table, and the shard may come back with other content under new serials. To be rid of withdrawn
records, or of single incidents, the catalog is compacted into a new one. Its first commit lists those as ``erased``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import trim
from deskmill.operators.browse import SEARCH_FIELDS, with_search_fields
from deskmill.operators.keyed import join_lookup, join_lookup_adaptive
from deskmill.operators.ordering import sort_by_range, number_rows, with_prefix_sum
from deskmill.operators.parts import pushdown_isin
from deskmill.operators.postings import (
    NGRAM_COUNTS_SCHEMA,
    POSTINGS_SCHEMA,
    block_of,
    candidates,
    next_block_start,
    ngram_counts,
    posting_lists,
    rarest_ngrams,
    record_ngrams,
    search_ngrams,
    intersect_postings,
)
from deskmill.operators.records import parse_lines, record_number
from deskmill.operators.search import parse_searches, verify_candidates
from deskmill.session import reliable_checkpoint
from deskmill.sinks.commits import CommitLog
from deskmill.sources.shards import SHARD_SUFFIXES, load_shard_lines, list_shard_names
from deskmill.sources.tables import collect_within_limit, read_parquet

LOG = logging.getLogger(__name__)

# Each table with its schema and the column that it is asked by.
_TABLES = {
    "records": (
        "block bigint, serial bigint, shard string, line_no bigint, line string, lookup_number string, "
        + ", ".join(f"{name} string" for name in SEARCH_FIELDS),
        "block",
    ),
    "postings": (POSTINGS_SCHEMA, "piece"),
    "pieces": (NGRAM_COUNTS_SCHEMA, "piece"),
    "incidents": (
        "number_hash bigint, lookup_number string, matches bigint, "
        "first struct<shard: string, line_no: bigint, serial: bigint>",
        "number_hash",
    ),
}
_SHARDS_SCHEMA = "shard string, records bigint, first_serial bigint, first_index bigint"
_FILE_ORDER = ("shard", "line_no")
_ERASED_SCHEMA = "number string"
# A request that needs more values than this of a table reads all of it, and leaves the choice to its join.
_MAX_NAMED_VALUES = 20_000
# A large index is written again only once the newer ones amount to a quarter of it.
_MAX_MERGE_SIZE_RATIO = 4


@dataclass(frozen=True)
class CatalogReport:
    """The shards and records that an update added, and the records that the catalog then holds."""

    new_shards: int
    new_records: int
    records: int


@dataclass(frozen=True)
class WithdrawalReport:
    """The shards and records that a withdrawal took out, and the records that the catalog then holds."""

    withdrawn_shards: int
    withdrawn_records: int
    records: int


@dataclass(frozen=True)
class CompactionReport:
    """The stored records that a compaction left behind as withdrawn or erased, and those of the new catalog."""

    withdrawn_records: int
    erased_records: int
    records: int


class TicketCatalog:
    """The catalog in ``folder``. It holds whole tickets, which aren't redacted.

    ``page_rows`` and ``row_group_bytes`` are the least that a request reads of a table, and what a Bloom filter covers.
    An update that would leave more than ``max_indexes`` merges the newest ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        page_rows: int = 1024,
        row_group_bytes: int = 32 << 20,
        max_indexes: int = 16,
    ) -> None:
        self._spark = spark
        self.folder = folder
        self._log = CommitLog(spark, folder)
        self._page_rows = page_rows
        self._row_group_bytes = row_group_bytes
        self._max_indexes = max_indexes

    def version(self) -> int:
        """How often the catalog has been written; 0 if it doesn't exist."""
        return self._log.last()

    def exists(self) -> bool:
        return self.version() > 0

    def extend(
        self,
        shards: DataFrame | str | Sequence[str],
        *,
        recursive: bool = True,
        suffixes: tuple[str, ...] = SHARD_SUFFIXES,
    ) -> CatalogReport:
        """Add the shards that the catalog lacks, from files, folders and globs or from a table of their lines.

        A shard is known by its name and is parsed only once, so it must be finished. If none is new, nothing is
        written. A stopped update leaves the catalog as it was. Records of erased incidents are left out.
        """
        last = self._log.last()
        skipped = self._shards(last).select("shard") if last else None
        lines = load_shard_lines(
            self._spark, shards, recursive=recursive, suffixes=suffixes, skipped=skipped
        )
        new_shards = reliable_checkpoint(lines.select("shard").distinct())
        stored = self._log.notes(last).get("records", 0)
        if not (shard_count := new_shards.count()) and last:
            return CatalogReport(0, 0, stored)

        if self._log.notes(last).get("erased"):
            ordered = sort_by_range(
                reliable_checkpoint(
                    _exclude_incidents(_parse_records(lines), self._erased())
                ),
                *_FILE_ORDER,
            )
        else:
            ordered = _parse_records(sort_by_range(lines, *_FILE_ORDER))
        count = self._add(ordered, new_shards)
        report = CatalogReport(shard_count, count, stored + count)
        LOG.info("Extended the catalog: %s", report)
        return report

    def compact_into(
        self, folder: str, erase: DataFrame | None = None
    ) -> CompactionReport:
        """Write a new catalog with one index, whose files hold only the records that this one serves.

        It also lacks every record that is looked up or listed under an ``incident_number`` of ``erase``, and keeps out
        those that later shards bring. The numbers are trimmed; blank, repeated and unknown ones do no harm. No shard is
        read. This catalog stays as it is, so the records are gone only once its folder has been retired.
        """
        target = TicketCatalog(
            self._spark,
            folder,
            self._page_rows,
            self._row_group_bytes,
            self._max_indexes,
        )
        if target.exists():
            raise FileExistsError(f"{folder} holds a catalog already.")
        commits, numbers = self._commits(), self._erased()
        if erase is not None:
            numbers = reliable_checkpoint(
                numbers.union(erase.select(trim("incident_number")))
                .filter("number != ''")
                .distinct()
            )
        stored = self._stored(commits, "records")
        kept = _exclude_incidents(
            self._served(commits[-1], stored).drop("list_index"), numbers
        )
        count = target._add(
            sort_by_range(kept, *_FILE_ORDER),
            self._shards(commits[-1]).select("shard"),
            numbers,
        )
        served = self._log.notes(commits[-1])["records"]
        report = CompactionReport(stored.count() - served, served - count, count)
        LOG.info("Compacted the catalog: %s", report)
        return report

    def withdraw(self, shards: DataFrame) -> WithdrawalReport:
        """Answer from now on as if each named ``shard`` had never been added. ``extend`` would read it anew.

        Null, unknown and repeated names do no harm, and if none is known, nothing is written. The records stay in
        the catalog's files; see ``compact_into``.
        """
        last = self._commits()[-1]
        known = self._shards(last)
        notes = self._log.notes(last)
        gone = reliable_checkpoint(
            known.join(shards.select("shard").distinct(), "shard", "left_semi")
        )
        shard_count, count = gone.agg(F.count("*"), F.sum("records")).first()
        if not shard_count:
            return WithdrawalReport(0, 0, notes["records"])

        def write(folder: str) -> None:
            self._write(self._stored([], "records"), folder, "records")
            _with_first_index(
                known.join(gone.select("shard"), "shard", "left_anti")
            ).write.parquet(f"{folder}/shards")

        report = WithdrawalReport(shard_count, count, notes["records"] - count)
        self._log.commit(last + 1, write, notes | {"records": report.records})
        LOG.info("Withdrew shards from the catalog: %s", report)
        return report

    def keep_only(
        self,
        shards: DataFrame | str | Sequence[str],
        *,
        recursive: bool = True,
        suffixes: tuple[str, ...] = SHARD_SUFFIXES,
    ) -> WithdrawalReport:
        """Withdraw the shards that aren't among those given as to ``extend``, such as a replaced conversion's."""
        present = list_shard_names(
            self._spark, shards, recursive=recursive, suffixes=suffixes
        )
        return self.withdraw(
            self._shards(self._commits()[-1]).join(present, "shard", "left_anti")
        )

    def search(
        self,
        searches: DataFrame,
        *,
        whole: bool = False,
        since: int = 0,
        as_of: int | None = None,
    ) -> DataFrame:
        """One row for each search (search_id, query_text) and each record that it matches as in ``run_searches``.

        A record comes with its shard, line_no, searchable fields and ``list_index``, its number among all records in
        file order. ``whole`` adds its ``line``. Later updates don't affect the result.

        ``as_of`` searches an earlier ``version``. ``since`` gives only the records added after that version, and opens
        no records or index written up to it.
        """
        last = self._commits()[-1] if as_of is None else as_of
        if not 0 <= since <= last <= self.version():
            raise ValueError(f"{self.folder} has no versions from {since} to {last}.")
        searches = parse_searches(searches)
        piece = F.col("piece")
        wanted = search_ngrams(searches)
        counts = (
            self._read(last, "pieces", wanted, piece, since)
            .groupBy(piece)
            .agg(F.sum("records").alias("records"))
        )
        anchors = reliable_checkpoint(rarest_ngrams(wanted, counts))
        # A merged index also lists older records.
        is_new = F.col("block") >= block_of(
            F.lit(self._log.notes(since).get("next_serial", 0))
        )
        blocks = reliable_checkpoint(
            intersect_postings(
                anchors,
                self._read(last, "postings", anchors, piece, since).filter(is_new),
            )
        )
        records = self._read(last, "records", blocks, F.col("block"), since)
        return self._listed(
            last,
            verify_candidates(candidates(blocks), records, searches),
            ["search_id"],
            whole,
        )

    def look_up(self, lookups: DataFrame, *, whole: bool = False) -> DataFrame:
        """For each lookup (lookup_id, incident_number) that has ``matches``, the first of them, given as by ``search``.

        The number is trimmed and must then match exactly.
        """
        last = self._commits()[-1]
        wanted = lookups.select(
            "lookup_id", trim("incident_number").alias("lookup_number")
        )
        by_shard = self._read(last, "incidents", wanted, F.xxhash64("lookup_number"))
        incidents = self._served_incidents(last, by_shard).groupBy("lookup_number")
        firsts = incidents.agg(
            F.sum("matches").alias("matches"), F.min("first")["serial"].alias("serial")
        )
        found = reliable_checkpoint(
            join_lookup(wanted, firsts, ["lookup_number"], "inner").drop(
                "lookup_number"
            )
        )
        records = self._read(last, "records", found, block_of("serial"))
        return self._listed(
            last,
            join_lookup(found, records, ["serial"], "inner"),
            ["lookup_id", "matches"],
            whole,
        )

    def lines_of(self, lookups: DataFrame) -> DataFrame:
        """The shard lines that the lookups find, each once, for tracing and showing incidents without the shards."""
        numbers = lookups.select(
            F.lit(0).alias("lookup_id"),
            trim("incident_number").alias("incident_number"),
        )
        return self.look_up(numbers.distinct(), whole=True).select(
            "shard", "line_no", "line"
        )

    def _add(
        self, ordered: DataFrame, new_shards: DataFrame, erased: DataFrame | None = None
    ) -> int:
        """Commit the records of some shards, given in file order, and return their number."""
        last = self._log.last()
        notes = self._log.notes(last)
        indexes = self._indexes(last)
        start = notes.get("next_serial", 0)
        numbered, count = number_rows(ordered, "serial")
        records = numbered.withColumn("serial", F.col("serial") + start).withColumn(
            "block", block_of("serial")
        )
        absorbed = (
            _select_indexes_to_merge(indexes, count)
            if len(indexes) >= self._max_indexes
            else []
        )
        size = count + sum(indexes.pop(number) for number in absorbed)

        def write(folder: str) -> None:
            saved = self._write(records, folder, "records")
            self._write_index(saved, absorbed, folder)
            _with_new_shards(self._shards(last), new_shards, saved).write.parquet(
                f"{folder}/shards"
            )
            if erased is not None:
                erased.write.parquet(f"{folder}/erased")

        notes |= {
            "records": notes.get("records", 0) + count,
            "next_serial": next_block_start(start + count),
        }
        notes |= {} if erased is None else {"erased": erased.count()}
        self._log.commit(
            last + 1, write, notes | {"indexes": [*indexes.items(), (last + 1, size)]}
        )
        return count

    def _erased(self) -> DataFrame:
        return self._log.read_inside(
            [1] if self._log.notes(1).get("erased") else [], "erased", _ERASED_SCHEMA
        )

    def _write_index(
        self, records: DataFrame, absorbed: Sequence[int], folder: str
    ) -> None:
        """One index of the new records and of all that the ``absorbed`` indexes cover."""
        lists = posting_lists(record_ngrams(records))
        numbered = records.filter("lookup_number != ''").selectExpr(
            "xxhash64(lookup_number) number_hash",
            "lookup_number",
            "1L matches",
            "struct(shard, line_no, serial) first",
        )
        if absorbed:
            lists = lists.union(self._stored(absorbed, "postings"))
            numbered = numbered.union(
                self._served_incidents(
                    self._log.last(), self._stored(absorbed, "incidents")
                )
            )
        postings = self._write(
            sort_by_range(lists, "piece", "block"), folder, "postings"
        )
        self._write(sort_by_range(ngram_counts(postings), "piece"), folder, "pieces")
        grouped = numbered.groupBy(
            "number_hash", "lookup_number", F.col("first.shard").alias("shard")
        )
        incidents = grouped.agg(
            F.sum("matches").alias("matches"), F.min("first").alias("first")
        ).drop("shard")
        self._write(sort_by_range(incidents, "number_hash"), folder, "incidents")

    def _indexes(self, commit: int) -> dict[int, int]:
        """The commits whose indexes serve the catalog as of ``commit``, oldest first, with how many records each."""
        return dict(self._log.notes(commit).get("indexes", []))

    def _write(self, ordered: DataFrame, folder: str, table: str) -> DataFrame:
        schema, key = _TABLES[table]
        layout = {
            "parquet.page.row.count.limit": self._page_rows,
            "parquet.block.size": self._row_group_bytes,
        }
        bloom = {
            f"parquet.bloom.filter.enabled#{key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        ordered.write.options(**layout, **bloom).parquet(f"{folder}/{table}")
        return read_parquet(self._spark, f"{folder}/{table}", schema)

    def _commits(self) -> list[int]:
        if not (numbers := self._log.numbers()):
            raise FileNotFoundError(f"{self.folder} holds no catalog.")
        return numbers

    def _read(
        self, last: int, table: str, asking: DataFrame, value: Column, since: int = 0
    ) -> DataFrame:
        """At least those rows written after ``since`` whose key is the ``value`` of a row of ``asking``."""
        _, key = _TABLES[table]
        commits = range(1, last + 1) if table == "records" else self._indexes(last)
        rows = self._stored([number for number in commits if number > since], table)
        needed = collect_within_limit(
            asking.select(value).distinct(), _MAX_NAMED_VALUES
        )
        return (
            rows
            if needed is None
            else rows.filter(pushdown_isin(key, [row[0] for row in needed]))
        )

    def _stored(self, commits: Sequence[int], table: str) -> DataFrame:
        return self._log.read_inside(commits, table, _TABLES[table][0])

    def _shards(self, commit: int) -> DataFrame:
        return self._log.read_inside(
            [commit] if commit else [], "shards", _SHARDS_SCHEMA
        )

    def _served(self, commit: int, rows: DataFrame) -> DataFrame:
        """The ``rows`` (shard, serial) of records that aren't withdrawn as of ``commit``, with their ``list_index``."""
        spans = self._shards(commit).select(
            "shard", F.struct("first_serial", "records", "first_index").alias("span")
        )
        offset = F.col("serial") - F.col("span.first_serial")
        inside = join_lookup_adaptive(rows, spans, ["shard"], "inner").filter(
            offset.between(0, F.col("span.records") - 1)
        )
        return inside.withColumn("list_index", F.col("span.first_index") + offset).drop(
            "span"
        )

    def _served_incidents(self, commit: int, incidents: DataFrame) -> DataFrame:
        return self._served(
            commit, incidents.select("*", "first.shard", "first.serial")
        ).select(*incidents.columns)

    def _listed(
        self, commit: int, hits: DataFrame, request: Sequence[str], whole: bool
    ) -> DataFrame:
        fields = (*SEARCH_FIELDS, "line") if whole else SEARCH_FIELDS
        return self._served(commit, hits).select(
            *request, "shard", "line_no", "list_index", *fields
        )


def _parse_records(lines: DataFrame) -> DataFrame:
    return (
        with_search_fields(parse_lines(lines))
        .withColumn("lookup_number", record_number())
        .drop("document")
    )


def _exclude_incidents(records: DataFrame, numbers: DataFrame) -> DataFrame:
    """A record that mixes layouts may be looked up under one number and listed under another. Either removes it."""
    for name in ("lookup_number", "incident_number"):
        records = join_lookup_adaptive(records, numbers.toDF(name), [name], "left_anti")
    return records


def _select_indexes_to_merge(indexes: Mapping[int, int], new_records: int) -> list[int]:
    """The newest index, and each older one for as long as it isn't far larger than all that is merged with it."""
    absorbed, size = [], new_records
    for number in reversed(indexes):
        if absorbed and indexes[number] > _MAX_MERGE_SIZE_RATIO * size:
            break
        absorbed.append(number)
        size += indexes[number]
    return absorbed


def _with_first_index(shards: DataFrame) -> DataFrame:
    """The shards, each with the ``first_index`` of its records in file order. That renumbers no stored record."""
    return with_prefix_sum(
        sort_by_range(shards.drop("first_index"), "shard"), "records", "first_index"
    )


def _with_new_shards(
    known: DataFrame, new_shards: DataFrame, records: DataFrame
) -> DataFrame:
    spans = records.groupBy("shard").agg(
        F.count("*").alias("records"), F.min("serial").alias("first_serial")
    )
    added = new_shards.join(spans, "shard", "left").fillna({"records": 0})
    return _with_first_index(added.unionByName(known.drop("first_index")))
