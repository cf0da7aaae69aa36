"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from deskmill.functions import jsontext
from deskmill.functions.text import trim
from deskmill.locations import Location
from deskmill.models.backends import create_live_model
from deskmill.models.chat import ChatModel, LiveLogModel, OfflineModel, RecordedModel
from deskmill.models.encoders import (
    Encoder,
    WordVectorEncoder,
    create_pretrained_encoder,
)
from deskmill.operators.browse import (
    LINE_WIDTH,
    format_details,
    format_listing,
    summary_line,
    with_search_fields,
)
from deskmill.operators.grounding import Documentation
from deskmill.operators.pages import DEFAULT_CHUNKING, Chunking
from deskmill.operators.records import find_first_matches, parse_lines
from deskmill.operators.rules import RuleSet
from deskmill.operators.search import run_searches
from deskmill.plans.alerts import SearchAlerts
from deskmill.plans.catalog import TicketCatalog
from deskmill.plans.convert import DEFAULT_FORMAT, ShardFormat, convert_export
from deskmill.plans.current_dataset import CurrentDataset
from deskmill.plans.end_to_end import build_dataset
from deskmill.plans.groundings import Groundings
from deskmill.plans.index import DocsIndex, load_documentation
from deskmill.plans.review import write_review_copy
from deskmill.plans.suggest import suggest_answers
from deskmill.plans.synthesize import Outputs, SynthesisRun
from deskmill.plans.trace import trace
from deskmill.queries.catalog import all_queries
from deskmill.queries.desk import SETTINGS_KEY
from deskmill.reports.outputs import (
    QA_VIEW_COLUMNS,
    preview_rows,
    inspect_outputs,
    get_row_at_index,
    with_original_ticket,
)
from deskmill.schemas import TABLES
from deskmill.session import build_session
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.outputs import validate_output_folders, write_parquet
from deskmill.sources.shards import BROWSABLE_SUFFIXES, read_shard_lines
from deskmill.sources.tables import literal_rows, read_parquet
from deskmill.streaming.dataset import (
    create_append_queue,
    start_merge_stream,
    start_synthesis_stream,
)
from deskmill.streaming.export import start_conversion_stream
from deskmill.streaming.manifest import ExportManifest
from deskmill.streaming.runner import StreamRun, read_table_stream

Options = argparse.Namespace


def _settings(options: Options) -> ModelSettings:
    return (
        ModelSettings.from_toml(options.settings)
        if options.settings
        else DEFAULT_SETTINGS
    )


def _model(spark: SparkSession, options: Options) -> ChatModel:
    if options.replay:
        return RecordedModel(
            read_parquet(spark, options.replay, TABLES["model_replies"])
        )
    return create_live_model(_settings(options))


def _encoder(spark: SparkSession, options: Options) -> Encoder:
    if options.word_vectors:
        return WordVectorEncoder(read_parquet(spark, options.word_vectors))
    if source := options.encoder or _settings(options).encoder_source:
        return create_pretrained_encoder(source)
    raise ValueError(
        "Name an encoder with --encoder, with --word-vectors, or as docs.model in the settings."
    )


def _load_documentation(spark: SparkSession, options: Options) -> Documentation | None:
    return (
        load_documentation(spark, options.index, _encoder(spark, options))
        if options.index
        else None
    )


def _chunking(options: Options) -> Chunking:
    return Chunking(options.base_url, options.max_chunk_chars)


def _build_shard_format(spark: SparkSession, options: Options) -> ShardFormat:
    root = (
        Location(spark, options.export).absolute() if options.absolute_paths else None
    )
    return ShardFormat(
        options.shard_size, options.prefix, options.gzip, options.keep_attachments, root
    )


def _read_shard_records(spark: SparkSession, options: Options) -> DataFrame:
    lines = read_shard_lines(
        spark, options.shards, recursive=options.recursive, suffixes=BROWSABLE_SUFFIXES
    )
    return parse_lines(lines)


def _get_throttle_options(options: Options) -> dict[str, int | None]:
    return {
        "backoff_after": options.backoff_after,
        "max_requests": options.max_requests,
    }


def _open_merged_dataset(
    spark: SparkSession, options: Options
) -> tuple[CurrentDataset, ChatModel]:
    """Return the dataset and its model. Requests missing from a replay log are queued without removing any rows."""
    docs = _load_documentation(spark, options)
    dataset = CurrentDataset(
        spark,
        options.output,
        _settings(options),
        docs,
        **_get_throttle_options(options),
    )
    if options.offline:
        return dataset, OfflineModel()
    return dataset, (
        LiveLogModel(_model(spark, options))
        if options.replay
        else _model(spark, options)
    )


def _print_json(value: object) -> None:
    print(json.dumps(value, indent=2, ensure_ascii=False, default=str))


def _print_rows(small_df: DataFrame) -> None:
    _print_json([row.asDict(recursive=True) for row in small_df.collect()])


def _run_convert(spark: SparkSession, options: Options) -> None:
    """Convert a folder of ticket files into rule-filtered JSONL shards."""
    report = convert_export(
        spark,
        options.export,
        options.output,
        options.rules,
        _build_shard_format(spark, options),
        overwrite=options.overwrite,
        limit=options.limit,
        recursive=options.recursive,
        quarantine=options.quarantine,
    )
    _print_json(asdict(report))


def _index(spark: SparkSession, options: Options) -> None:
    """Build a search index from a folder of markdown pages."""
    index = DocsIndex(
        spark, options.output, _encoder(spark, options), _chunking(options)
    )
    report = index.build(options.docs, overwrite=options.overwrite)
    index.prepare_search()
    _print_json(asdict(report))


def _run_refresh_index(spark: SparkSession, options: Options) -> None:
    """Apply a Parquet table of page edits and deletions to a stored index."""
    index = DocsIndex(
        spark, options.index, _encoder(spark, options), _chunking(options)
    )
    if not index.exists():
        raise FileNotFoundError(f"{options.index} holds no index.")
    index.refresh(read_parquet(spark, options.changes, TABLES["doc_changes"]))


def _run_synthesize(spark: SparkSession, options: Options) -> None:
    """Run the quality gate on tickets in JSONL shards and write the Q&A dataset."""
    run = SynthesisRun(
        spark,
        _model(spark, options),
        _settings(options),
        _load_documentation(spark, options),
        options.state,
    )
    outputs = Outputs(
        options.output, options.rejected, options.overwrite, options.redact_rejected
    )
    _print_json(
        asdict(
            run.run(
                options.shards,
                outputs,
                limit=options.limit,
                recursive=options.recursive,
            )
        )
    )


def _build(spark: SparkSession, options: Options) -> None:
    """Run convert, index and synthesize in order."""
    report = build_dataset(
        spark,
        options.export,
        options.docs,
        options.output,
        rules=options.rules,
        model=_model(spark, options),
        encoder=_encoder(spark, options),
        settings=_settings(options),
        chunking=_chunking(options),
        state=options.state,
        overwrite=options.overwrite,
    )
    _print_json(asdict(report))


def _run_merge(spark: SparkSession, options: Options) -> None:
    """Upsert ticket records into a dataset with one row per ticket. Without --tickets, only drain its queue."""
    dataset, model = _open_merged_dataset(spark, options)
    if options.tickets:
        _print_json(
            asdict(
                dataset.merge(
                    read_parquet(spark, options.tickets, TABLES["ticket_records"]),
                    model,
                )
            )
        )
    elif dataset.exists():
        _print_json(asdict(dataset.drain(model)))
    else:
        raise FileNotFoundError(f"{options.output} holds no merged dataset.")


def _run_queue(spark: SparkSession, options: Options) -> None:
    """Show the run history and oldest pending requests for a merged dataset or streaming output."""
    dataset = CurrentDataset(spark, options.output)
    queue = (
        dataset.queue
        if dataset.exists()
        else create_append_queue(spark, options.output)
    )
    pending_df = queue.waiting().select(
        "record_id", "source_path", "status", "runs", "asked_in"
    )
    oldest_rows = pending_df.orderBy(pending_df["runs"].desc(), "record_id").take(
        options.rows
    )
    _print_json(
        {
            "runs": list(map(asdict, queue.history())),
            "waiting": [row.asDict() for row in oldest_rows],
        }
    )


def _run_ground(spark: SparkSession, options: Options) -> None:
    """Store the most relevant documentation for each ticket. Without --tickets, only refresh stored results."""
    index = DocsIndex(spark, options.index, _encoder(spark, options))
    groundings = Groundings(spark, options.output, index, _settings(options).top_k)
    if options.tickets:
        tickets = read_parquet(spark, options.tickets, TABLES["ticket_records"])
        groundings.add(tickets.select("record_id", "incident_fields.short_description"))
    else:
        _print_json(asdict(groundings.update()))


def _run_attach(spark: SparkSession, options: Options) -> None:
    """Write a copy of a dataset with the full, unredacted ticket attached to each row."""
    paths = options.accepted, options.shards, options.output
    _print_json(
        asdict(
            write_review_copy(
                spark, *paths, recursive=options.recursive, overwrite=options.overwrite
            )
        )
    )


def _catalog(spark: SparkSession, options: Options) -> None:
    """Create a searchable catalog of shard records, or add new shards to an existing one."""
    catalog = TicketCatalog(spark, options.catalog)
    read_options = {"recursive": options.recursive, "suffixes": BROWSABLE_SUFFIXES}
    if options.reread:
        shard_paths = ((Location(spark, shard).absolute(),) for shard in options.reread)
        catalog.withdraw(literal_rows(spark, shard_paths, "shard string"))
    report = asdict(catalog.extend(options.shards, **read_options))
    _print_json(
        report | asdict(catalog.keep_only(options.shards, **read_options))
        if options.drop_missing
        else report
    )


def _run_compact(spark: SparkSession, options: Options) -> None:
    """Write a compacted copy of a catalog, excluding soft-deleted records and any specified incidents."""
    incidents_to_delete = literal_rows(
        spark, zip(options.incidents or ()), "incident_number string"
    )
    _print_json(
        asdict(
            TicketCatalog(spark, options.catalog).compact_into(
                options.output, incidents_to_delete
            )
        )
    )


def _run_alerts(spark: SparkSession, options: Options) -> None:
    """Run saved searches against a catalog and store the matches not yet reported."""
    alerts = SearchAlerts(spark, options.output, TicketCatalog(spark, options.catalog))
    _print_json(
        asdict(
            alerts.poll(read_parquet(spark, options.searches, TABLES["saved_searches"]))
        )
    )


def _run_search(spark: SparkSession, options: Options) -> None:
    """List the shard records that match keywords and field:value filters."""
    search_df = literal_rows(spark, [(0, options.query)], TABLES["saved_searches"])
    if options.catalog:
        matches = TicketCatalog(spark, options.catalog).search(search_df)
        lines = matches.withColumn("summary_line", summary_line(options.width))
    else:
        indexed_df = with_search_fields(_read_shard_records(spark, options))
        lines = format_listing(indexed_df, options.width).join(
            run_searches(indexed_df, search_df), ["shard", "line_no"], "semi"
        )
    for row in lines.orderBy("list_index").take(options.rows):
        print(row.summary_line)


def _run_show(spark: SparkSession, options: Options) -> None:
    """Show the first shard record of an incident."""
    lookup_df = literal_rows(
        spark, [(options.incident.strip(),)], "incident_number string"
    )
    if options.catalog:
        matches = parse_lines(TicketCatalog(spark, options.catalog).lines_of(lookup_df))
    else:
        matches = parse_lines(
            find_first_matches(lookup_df, _read_shard_records(spark, options), "line")
        )
    row = (
        matches.select(jsontext.pretty_print_json(trim("line"), matches["document"]))
        if options.raw
        else format_details(matches)
    ).first()
    if row is None:
        raise ValueError(f"No record has the incident number {options.incident}.")
    if options.raw:
        print(row[0])
    else:
        _print_json(row.asDict())


def _run_trace(spark: SparkSession, options: Options) -> None:
    """Trace incidents through retrieval, the quality gate and synthesis, showing prompts and raw responses."""
    lookup_rows = (
        (lookup_id, number, options.force_qa)
        for lookup_id, number in enumerate(options.incidents)
    )
    lookups = literal_rows(spark, lookup_rows, TABLES["incident_lookups"])
    if options.catalog:
        lines = TicketCatalog(spark, options.catalog).lines_of(lookups)
    else:
        lines = read_shard_lines(spark, options.shards, recursive=options.recursive)
    trace_df = trace(
        lookups,
        lines,
        _model(spark, options),
        _settings(options),
        _load_documentation(spark, options),
    )
    _print_rows(trace_df.orderBy("lookup_id"))


def _run_inspect(spark: SparkSession, options: Options) -> None:
    """Show the sizes and columns of a run's accepted and rejected outputs, or a preview or one full row of either."""
    folder = options.accepted or options.rejected
    if not folder:
        raise ValueError("Name a folder with --accepted or --rejected.")
    if options.row is not None:
        _print_rows(
            with_original_ticket(
                get_row_at_index(read_parquet(spark, folder), options.row)
            )
        )
    elif options.accepted and options.rejected:
        _print_rows(inspect_outputs(spark, options.accepted, options.rejected))
    else:
        df = read_parquet(spark, folder)
        columns = options.columns or (
            QA_VIEW_COLUMNS if options.accepted else df.columns
        )
        _print_rows(preview_rows(df, columns, options.rows))


def _run_suggest(spark: SparkSession, options: Options) -> None:
    """Suggest past answers from a Q&A dataset for the open tickets of an export."""
    paths = options.accepted, options.export, options.output
    _print_json(
        asdict(
            suggest_answers(
                spark, *paths, _encoder(spark, options), overwrite=options.overwrite
            )
        )
    )


def _run_watch_export(spark: SparkSession, options: Options) -> None:
    """Convert ticket files as they arrive in a folder."""
    rules = RuleSet.from_toml(options.rules)
    manifest = ExportManifest(spark, options.export, f"{options.output}/_files")
    run = StreamRun(options.checkpoint, options.interval)
    shard_format = _build_shard_format(spark, options)
    query = start_conversion_stream(
        manifest.files(), rules, options.output, options.quarantine, run, shard_format
    )
    manifest.follow(query, options.interval)


def _run_watch_tickets(spark: SparkSession, options: Options) -> None:
    """Run the quality gate and Q&A synthesis on Parquet files of ticket records as they arrive in a folder."""
    tickets = read_table_stream(spark, options.tickets, "ticket_records")
    run = StreamRun(options.checkpoint, options.interval)
    model = _model(spark, options)
    settings = _settings(options)
    docs = _load_documentation(spark, options)
    start_synthesis_stream(
        tickets,
        model,
        options.output,
        run,
        settings,
        docs,
        **_get_throttle_options(options),
    ).awaitTermination()


def _run_watch_merge(spark: SparkSession, options: Options) -> None:
    """Stream ticket records from a Parquet folder and upsert them into a dataset with one row per ticket."""
    dataset, model = _open_merged_dataset(spark, options)
    tickets = read_table_stream(spark, options.tickets, "ticket_records")
    start_merge_stream(
        tickets, model, dataset, StreamRun(options.checkpoint, options.interval)
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a job or report by name on a folder of Parquet tables."""
    validate_output_folders(spark, [options.output], options.overwrite)
    if options.settings:
        spark.conf.set(SETTINGS_KEY, options.settings)
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        _print_json(
            {"rows": write_parquet(result, options.output, overwrite=options.overwrite)}
        )
    else:
        _print_rows(result.limit(options.rows))


_FLAGS = {
    "export": {"help": "folder with one .json file per ticket"},
    "docs": {"help": "folder of markdown pages"},
    "shards": {"nargs": "+", "help": "JSONL files, folders or globs"},
    "tickets": {"help": "folder with Parquet files of ticket records"},
    "catalog": {"help": "folder of a catalog of shard records"},
    "reread": {
        "nargs": "+",
        "help": "cataloged files among the shards that have been written anew",
    },
    "drop-missing": {
        "action": "store_true",
        "help": "withdraw the cataloged shards that aren't among those given",
    },
    "searches": {"help": "Parquet table of saved searches"},
    "tables": {"help": "folder of Parquet tables"},
    "changes": {"help": "Parquet table of page edits and deletions"},
    "no-recursive": {
        "action": "store_false",
        "dest": "recursive",
        "help": "read only the top folder",
    },
    "limit": {"type": int, "help": "take only the first N files or tickets"},
    "output": {"help": "folder to write"},
    "overwrite": {"action": "store_true", "help": "replace existing outputs"},
    "rules": {"help": "TOML file of filter rules"},
    "quarantine": {"help": "folder for files that are no tickets"},
    "shard-size": {
        "type": int,
        "default": DEFAULT_FORMAT.shard_size,
        "help": "most tickets in a shard",
    },
    "prefix": {"default": DEFAULT_FORMAT.prefix, "help": "start of the shards' names"},
    "gzip": {"action": "store_true", "help": "compress the shards"},
    "keep-attachments": {
        "action": "store_true",
        "help": "keep each ticket's attachments list",
    },
    "absolute-paths": {"action": "store_true", "help": "record source_path in full"},
    "settings": {"help": "TOML file of model settings"},
    "replay": {"help": "answer from this Parquet log of calls instead of a live model"},
    "offline": {
        "action": "store_true",
        "help": "ask no model, and only queue the requests",
    },
    "backoff-after": {
        "type": int,
        "help": "ask ever less often about a request that has waited N runs",
    },
    "max-requests": {
        "type": int,
        "help": "ask about at most N records in a run or batch, and keep the rest queued",
    },
    "state": {"help": "folder of saved model results; name it again to resume"},
    "accepted": {"help": "folder of the dataset"},
    "rejected": {"help": "folder of the tickets that the gate rejects"},
    "redact-rejected": {
        "action": "store_true",
        "help": "redact the rejected output too",
    },
    "index": {"help": "folder of the documentation index"},
    "encoder": {
        "help": "pretrained encoder: a sentence-transformers model or an .onnx file"
    },
    "word-vectors": {"help": "encode with this Parquet table of word vectors"},
    "base-url": {
        "default": DEFAULT_CHUNKING.base_url,
        "help": "where the documentation is published",
    },
    "max-chunk-chars": {
        "type": int,
        "default": DEFAULT_CHUNKING.max_chars,
        "help": "longest chunk",
    },
    "query": {"default": "", "help": "for example 'state:closed vpn'"},
    "width": {"type": int, "default": LINE_WIDTH, "help": "longest line"},
    "rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "row": {
        "type": int,
        "nargs": "?",
        "const": 0,
        "help": "print the whole row at this index, by default the first",
    },
    "columns": {"nargs": "+", "help": "columns to print; absent ones are ignored"},
    "incident": {"help": "incident number"},
    "incidents": {"nargs": "+", "help": "incident numbers"},
    "raw": {"action": "store_true", "help": "print the record's whole JSON"},
    "force-qa": {"action": "store_true", "help": "write Q&A even if the gate rejects"},
    "checkpoint": {"help": "folder from which the stream resumes"},
    "interval": {"help": "keep running, with a batch every e.g. '5 minutes'"},
}
_SHARD_FLAGS = "shard-size prefix gzip keep-attachments absolute-paths"
_ENCODER_FLAGS = "settings encoder word-vectors"
_CHUNKING_FLAGS = "base-url max-chunk-chars"
_THROTTLE_FLAGS = "backoff-after max-requests"

# Subcommand -> (handler, required flags, optional flags). For flags joined by "|", exactly one is required.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], str, str]] = {
    "convert": (
        _run_convert,
        "export output rules",
        f"{_SHARD_FLAGS} quarantine limit no-recursive overwrite",
    ),
    "index": (_index, "docs output", f"{_ENCODER_FLAGS} {_CHUNKING_FLAGS} overwrite"),
    "refresh-index": (
        _run_refresh_index,
        "index changes",
        f"{_ENCODER_FLAGS} {_CHUNKING_FLAGS}",
    ),
    "synthesize": (
        _run_synthesize,
        "shards output",
        f"rejected redact-rejected state replay index {_ENCODER_FLAGS} limit no-recursive overwrite",
    ),
    "build": (
        _build,
        "export docs output rules",
        f"state replay {_ENCODER_FLAGS} {_CHUNKING_FLAGS} overwrite",
    ),
    "merge": (
        _run_merge,
        "output",
        f"tickets replay offline {_THROTTLE_FLAGS} index {_ENCODER_FLAGS}",
    ),
    "queue": (_run_queue, "output", "rows"),
    "ground": (_run_ground, "index output", f"tickets {_ENCODER_FLAGS}"),
    "attach": (_run_attach, "accepted shards output", "no-recursive overwrite"),
    "catalog": (_catalog, "shards catalog", "reread drop-missing no-recursive"),
    "compact": (_run_compact, "catalog output", "incidents"),
    "alerts": (_run_alerts, "catalog searches output", ""),
    "search": (_run_search, "shards|catalog", "query width rows no-recursive"),
    "show": (_run_show, "shards|catalog incident", "raw no-recursive"),
    "trace": (
        _run_trace,
        "shards|catalog incidents",
        f"force-qa replay index {_ENCODER_FLAGS} no-recursive",
    ),
    "inspect": (_run_inspect, "", "accepted rejected columns rows row"),
    "suggest": (_run_suggest, "accepted export output", f"{_ENCODER_FLAGS} overwrite"),
    "watch-export": (
        _run_watch_export,
        "export output quarantine rules checkpoint",
        f"{_SHARD_FLAGS} interval",
    ),
    "watch-tickets": (
        _run_watch_tickets,
        "tickets output checkpoint",
        f"replay {_THROTTLE_FLAGS} index {_ENCODER_FLAGS} interval",
    ),
    "watch-merge": (
        _run_watch_merge,
        "tickets output checkpoint",
        f"replay offline {_THROTTLE_FLAGS} index {_ENCODER_FLAGS} interval",
    ),
    "query": (_run_query, "tables", "settings output overwrite rows"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "deskmill", description="Turn help-desk tickets into a Q&A dataset."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument("--quiet", action="store_true", help="log only warnings")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        for alternatives in required.split():
            exclusive_group = subcommand.add_mutually_exclusive_group(required=True)
            for flag in alternatives.split("|"):
                exclusive_group.add_argument(f"--{flag}", **_FLAGS[flag])
        for flag in optional.split():
            subcommand.add_argument(f"--{flag}", **_FLAGS[flag])
    subcommands.choices["query"].add_argument(
        "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskmill").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (OSError, ValueError) as error:
        print(f"deskmill: {error}", file=sys.stderr)
        return 1
    return 0
