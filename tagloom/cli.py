"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.frames import rebalance_scan
from tagloom.jobs import extract, keyless, predict, refresh, release, train, upkeep
from tagloom.operators.extract import extract as extract_rows
from tagloom.operators.extract import is_selected
from tagloom.plans.catalog import named_queries
from tagloom.session import build_session
from tagloom.settings import Selection, TrainingSettings
from tagloom.sources.lexicons import import_english_lexicon, load_lexicon, read_wordnet
from tagloom.sources.model_store import ModelError, ModelStore, list_versions
from tagloom.sources.tables import Source, write_table
from tagloom.streaming import predict as predict_streams, updates as update_streams
from tagloom.streaming.extract import start_extract_stream
from tagloom.streaming.learn import OnlineTrainer


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _options_from_settings(settings) -> dict[str, dict]:
    """Build one CLI option per settings field, using the field's value as the default."""
    options = {}
    for name, default in vars(settings).items():
        arg_type = date.fromisoformat if isinstance(default, date) else type(default)
        kwargs = {"type": arg_type, "default": default, "help": "default: %(default)s"}
        options[name.replace("_", "-")] = (
            {"action": "store_true"} if arg_type is bool else kwargs
        )
    return options


# Each group maps option names to add_argument kwargs. Commands merge the groups they need.
_INPUT_OPTIONS = {
    "format": {
        "default": "parquet",
        "help": "a Spark data source, or 'table' for the catalog",
    },
    "option": {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "KEY=VALUE",
    },
}
_QUESTIONS_OPTIONS = {
    "questions": _required_option("where the questions are"),
    **_INPUT_OPTIONS,
}
_UPDATES_OPTIONS = {
    "updates": _required_option("where the question updates are"),
    **_INPUT_OPTIONS,
}
_REQUESTS_OPTIONS = {
    "requests": _required_option("where the requests are"),
    **_INPUT_OPTIONS,
}
_LEXICON_OPTIONS = {
    "lexicon": _required_option("the folder of the stop word and verb tables")
}
_STORE_OPTIONS = {"models": _required_option("the folder of the model store")}
_MODEL_OPTIONS = _LEXICON_OPTIONS | _STORE_OPTIONS
_STAGING_OPTIONS = {"staging": _required_option("the folder of the staged CSV files")}
_PREFIX_OPTIONS = {
    "prefix": {
        "default": "",
        "help": "read only files whose relative path starts with it",
    }
}
_REJECTS_OPTIONS = {"rejects": {"help": "a folder for the bad records"}}
_OUTPUT_OPTIONS = {"output": _required_option("the folder of the result")}
_STATE_OPTIONS = {
    "state": _required_option("the folder of the job's tables and checkpoint")
}
_CHECKPOINT_OPTIONS = {
    "checkpoint": _required_option("the folder of the stream's checkpoint")
}
_PUBLISH_VERSION_OPTIONS = {"version": _required_option("the version to publish")}
_LOAD_VERSION_OPTIONS = {"version": {"help": "default: the newest complete version"}}
_CLEAN_MARKUP_OPTIONS = {
    "clean-markup": {
        "action": "store_true",
        "help": "clean requests like training text",
    }
}
_INTERVAL_OPTIONS = {
    "interval": {"help": "such as '30 seconds'; default: work off the backlog and end"}
}
_MAX_DELAY_OPTIONS = {
    "max-delay": {
        "help": "such as '7 days': forget older request ids, to bound the state"
    }
}
_VERB_OPTIONS = {
    "wordnet": {
        "help": "WordNet's dict folder, for the verb tables that are not given"
    },
    "verbs": {"help": "where a table of lemma is"},
    "irregular-verbs": {"help": "where a table of form and lemma is"},
    **_INPUT_OPTIONS,
}
_SELECTION_OPTIONS = _options_from_settings(Selection())
_TRAINING_OPTIONS = _options_from_settings(TrainingSettings())


class CommandContext(argparse.Namespace):
    """Parsed CLI options, with helpers that build the objects they configure."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    def source(self, location: str) -> Source:
        return Source(location, self.format, dict(self.option))

    def read(self, location: str, schema: schemas.Schema) -> DataFrame:
        return rebalance_scan(self.source(location).read(self.spark, schema))

    def read_stream(self, location: str, schema: schemas.Schema) -> DataFrame:
        return self.source(location).read_stream(self.spark, schema)

    def unapplied_updates(self):
        updates = self.read(self.updates, schemas.QUESTION_UPDATES)
        return upkeep.unapplied_updates(updates, f"{self.state}/applied")

    def settings(self, settings_cls):
        return settings_cls(
            **{field.name: getattr(self, field.name) for field in fields(settings_cls)}
        )

    def lexicon_and_store(self):
        return load_lexicon(self.spark, self.lexicon), ModelStore(
            self.spark, self.models
        )


_COMMANDS: dict[str, tuple[Callable, dict[str, dict]]] = {}


def _command(name: str, options: dict[str, dict]):
    def register(handler: Callable[[CommandContext], None]):
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("import-lexicon", _VERB_OPTIONS | _LEXICON_OPTIONS)
def _import_lexicon(run: CommandContext) -> None:
    """Import the English stop words, plus verbs and irregular forms if provided."""
    verbs, irregular_verbs = (
        read_wordnet(run.spark, run.wordnet) if run.wordnet else (None, None)
    )
    if run.verbs:
        verbs = run.read(run.verbs, schemas.TABLES["verbs"])
    if run.irregular_verbs:
        irregular_verbs = run.read(
            run.irregular_verbs, schemas.TABLES["irregular_verbs"]
        )
    import_english_lexicon(run.spark, run.lexicon, verbs, irregular_verbs)


@_command(
    "import-keyless",
    _STAGING_OPTIONS | _PREFIX_OPTIONS | _OUTPUT_OPTIONS | _REJECTS_OPTIONS,
)
def _import_keyless(run: CommandContext) -> None:
    """Assign surrogate keys to staged CSV records without ids, and stage them for training."""
    keyless.run_keyless_import(
        run.spark, run.staging, run.prefix, run.output, run.rejects
    )


@_command("extract", _QUESTIONS_OPTIONS | _OUTPUT_OPTIONS | _SELECTION_OPTIONS)
def _extract(run: CommandContext) -> None:
    """Stage recent, answered, high-scoring questions as cleaned CSV."""
    extract.run_extract(
        run.spark, run.source(run.questions), run.output, run.settings(Selection)
    )


@_command("validate", _QUESTIONS_OPTIONS | _OUTPUT_OPTIONS | _SELECTION_OPTIONS)
def _validate(run: CommandContext) -> None:
    """Report selected questions with data quality problems that would affect training."""
    source = run.source(run.questions)
    selection = run.settings(Selection)
    problems = extract.run_validation(run.spark, source, run.output, selection)
    problems.groupBy("problem").count().orderBy("problem").show()


@_command(
    "train",
    _STAGING_OPTIONS
    | _PREFIX_OPTIONS
    | _REJECTS_OPTIONS
    | _MODEL_OPTIONS
    | _PUBLISH_VERSION_OPTIONS
    | _TRAINING_OPTIONS,
)
def _train(run: CommandContext) -> None:
    """Train on staged CSV files and publish the model."""
    settings = run.settings(TrainingSettings)
    report = train.run_training(
        run.staging,
        run.prefix,
        *run.lexicon_and_store(),
        run.version,
        settings,
        run.rejects,
    )
    report.drop("c", "fold").show(settings.n_labels)


@_command(
    "train-table",
    {"extract": _required_option("where the extract is"), **_INPUT_OPTIONS}
    | _MODEL_OPTIONS
    | _PUBLISH_VERSION_OPTIONS
    | _TRAINING_OPTIONS,
)
def _train_table(run: CommandContext) -> None:
    """Train on an extract in any format, such as that of stream-extract, and publish the model."""
    extract_df = run.read(run.extract, schemas.EXTRACT)
    settings = run.settings(TrainingSettings)
    train.train_on_extract(extract_df, *run.lexicon_and_store(), run.version, settings)


@_command(
    "refresh",
    _QUESTIONS_OPTIONS
    | _STAGING_OPTIONS
    | _MODEL_OPTIONS
    | _SELECTION_OPTIONS
    | _TRAINING_OPTIONS,
)
def _refresh(run: CommandContext) -> None:
    """Extract, train from scratch, and publish the model under the as-of date."""
    settings = run.settings(Selection), run.settings(TrainingSettings)
    source = run.source(run.questions)
    refresh.run_refresh(
        run.spark, source, run.staging, *run.lexicon_and_store(), *settings
    )


@_command(
    "promote",
    _QUESTIONS_OPTIONS | _MODEL_OPTIONS | _SELECTION_OPTIONS | _TRAINING_OPTIONS,
)
def _promote(run: CommandContext) -> None:
    """Train a model, and publish it only if it beats the deployed one on held-out questions."""
    settings = run.settings(Selection), run.settings(TrainingSettings)
    comparison = release.run_release(
        run.spark, run.source(run.questions), *run.lexicon_and_store(), *settings
    )
    comparison.show(truncate=False)


@_command(
    "refit",
    _QUESTIONS_OPTIONS
    | _MODEL_OPTIONS
    | _PUBLISH_VERSION_OPTIONS
    | _STATE_OPTIONS
    | _SELECTION_OPTIONS,
)
def _refit(run: CommandContext) -> None:
    """Refit the deployed model from its stored weights, resuming any interrupted run."""
    questions = run.read(run.questions, schemas.QUESTIONS)
    selected = questions.filter(is_selected(run.settings(Selection)))
    report = train.run_refit(selected, *run.lexicon_and_store(), run.version, run.state)
    report.show(report.count())


@_command("versions", _STORE_OPTIONS)
def _versions(run: CommandContext) -> None:
    """Show the stored model versions and which one is used for prediction."""
    versions = list_versions(ModelStore(run.spark, run.models).tables())
    versions.orderBy("model_version").show(versions.count(), truncate=False)


@_command(
    "predict",
    _REQUESTS_OPTIONS
    | _MODEL_OPTIONS
    | _OUTPUT_OPTIONS
    | _LOAD_VERSION_OPTIONS
    | _CLEAN_MARKUP_OPTIONS,
)
def _predict(run: CommandContext) -> None:
    """Predict tags for a table of JSON requests."""
    requests = run.read(run.requests, schemas.TAG_REQUESTS)
    predict.run_prediction(
        requests, *run.lexicon_and_store(), run.output, run.version, run.clean_markup
    )


@_command(
    "tag", _QUESTIONS_OPTIONS | _MODEL_OPTIONS | _OUTPUT_OPTIONS | _LOAD_VERSION_OPTIONS
)
def _tag(run: CommandContext) -> None:
    """Predict tags for all questions and overwrite the output table."""
    run.source(run.questions).check_outside(run.spark, run.output)
    questions = run.read(run.questions, schemas.QUESTIONS)
    predict.run_tagging(questions, *run.lexicon_and_store(), run.output, run.version)


@_command("merge", _QUESTIONS_OPTIONS | _UPDATES_OPTIONS | _STATE_OPTIONS)
def _merge(run: CommandContext) -> None:
    """Merge a change feed into a stored copy of the questions, created on the first run."""
    table = upkeep.question_table(run.spark, f"{run.state}/questions")
    table.create(run.read(run.questions, schemas.QUESTIONS))
    with run.unapplied_updates() as updates:
        upkeep.merge_updates(table, updates)


@_command(
    "advance",
    _QUESTIONS_OPTIONS
    | _UPDATES_OPTIONS
    | _STATE_OPTIONS
    | _SELECTION_OPTIONS
    | {"lexicon": {"help": "also keep term counts"}},
)
def _advance(run: CommandContext) -> None:
    """Update a stored extract to the as-of date from a change feed. The first run creates the extract."""
    selection = run.settings(Selection)
    table = upkeep.extract_table(run.spark, f"{run.state}/extract")
    table.create(extract_rows(run.read(run.questions, schemas.QUESTIONS), selection))
    with run.unapplied_updates() as updates:
        upkeep.advance_extract(table, updates, selection)
    if run.lexicon:
        stats = upkeep.term_stats_table(run.spark, f"{run.state}/term_stats")
        upkeep.update_term_stats(stats, table, load_lexicon(run.spark, run.lexicon))


@_command(
    "stream-extract",
    _QUESTIONS_OPTIONS
    | _OUTPUT_OPTIONS
    | _CHECKPOINT_OPTIONS
    | _SELECTION_OPTIONS
    | _INTERVAL_OPTIONS,
)
def _stream_extract(run: CommandContext) -> None:
    """Filter and clean a stream of questions."""
    questions = run.read_stream(run.questions, schemas.QUESTIONS)
    start_extract_stream(
        questions, run.settings(Selection), run.output, run.checkpoint, run.interval
    ).awaitTermination()


@_command(
    "stream-predict",
    _REQUESTS_OPTIONS
    | _MODEL_OPTIONS
    | _OUTPUT_OPTIONS
    | _CHECKPOINT_OPTIONS
    | _INTERVAL_OPTIONS
    | _MAX_DELAY_OPTIONS
    | _CLEAN_MARKUP_OPTIONS
    | _LOAD_VERSION_OPTIONS,
)
def _stream_predict(run: CommandContext) -> None:
    """Predict tags for a stream of requests, using a model loaded at startup."""
    inputs = (
        run.read_stream(run.requests, schemas.TAG_REQUESTS),
        *run.lexicon_and_store(),
    )
    predict_streams.start_prediction_stream(
        *inputs,
        run.output,
        run.checkpoint,
        interval=run.interval,
        max_delay=run.max_delay,
        clean_markup=run.clean_markup,
        version=run.version,
    ).awaitTermination()


@_command(
    "stream-hourly-tags",
    _REQUESTS_OPTIONS
    | _MODEL_OPTIONS
    | _STATE_OPTIONS
    | _INTERVAL_OPTIONS
    | _MAX_DELAY_OPTIONS,
)
def _stream_hourly_tags(run: CommandContext) -> None:
    """Count the predicted tags per hour."""
    inputs = (
        run.read_stream(run.requests, schemas.TAG_REQUESTS),
        *run.lexicon_and_store(),
    )
    predict_streams.start_hourly_tags_stream(
        *inputs, run.state, run.interval, run.max_delay
    ).awaitTermination()


@_command(
    "stream-health",
    _REQUESTS_OPTIONS
    | _MODEL_OPTIONS
    | _STATE_OPTIONS
    | _INTERVAL_OPTIONS
    | _MAX_DELAY_OPTIONS,
)
def _stream_health(run: CommandContext) -> None:
    """Monitor rejected requests, empty predictions and out-of-vocabulary words."""
    inputs = (
        run.read_stream(run.requests, schemas.TAG_REQUESTS),
        *run.lexicon_and_store(),
    )
    predict_streams.start_request_health_stream(
        *inputs, run.state, run.interval, run.max_delay
    ).awaitTermination()


@_command(
    "stream-retag",
    _QUESTIONS_OPTIONS
    | _UPDATES_OPTIONS
    | _MODEL_OPTIONS
    | _STATE_OPTIONS
    | _INTERVAL_OPTIONS,
)
def _stream_retag(run: CommandContext) -> None:
    """Keep a table of predicted tags in sync with the update stream."""
    questions = run.read(run.questions, schemas.QUESTIONS)
    updates = run.read_stream(run.updates, schemas.QUESTION_UPDATES)
    update_streams.start_retagging_stream(
        questions, updates, *run.lexicon_and_store(), run.state, run.interval
    ).awaitTermination()


@_command(
    "stream-top-tags",
    _QUESTIONS_OPTIONS
    | _UPDATES_OPTIONS
    | _STATE_OPTIONS
    | _SELECTION_OPTIONS
    | _INTERVAL_OPTIONS
    | {"n-labels": _TRAINING_OPTIONS["n-labels"]},
)
def _stream_top_tags(run: CommandContext) -> None:
    """Maintain a ranking of the most frequent tags from the update stream."""
    ranking = update_streams.TagRanking(
        run.spark, run.state, run.settings(Selection), run.n_labels
    )
    questions = run.read(run.questions, schemas.QUESTIONS)
    updates = run.read_stream(run.updates, schemas.QUESTION_UPDATES)
    ranking.start(questions, updates, run.interval).awaitTermination()


@_command(
    "stream-learn",
    _UPDATES_OPTIONS
    | _MODEL_OPTIONS
    | _STATE_OPTIONS
    | _INTERVAL_OPTIONS
    | {name: _TRAINING_OPTIONS[name] for name in ("c", "max-iterations")},
)
def _stream_learn(run: CommandContext) -> None:
    """Incrementally train the deployed model on newly tagged questions."""
    updates = run.read_stream(run.updates, schemas.QUESTION_UPDATES)
    trainer = OnlineTrainer(
        *run.lexicon_and_store(), run.state, run.c, run.max_iterations
    )
    trainer.start(updates, run.interval).awaitTermination()


@_command("queries", {})
def _list_queries(_: CommandContext) -> None:
    """List the named queries and what each returns."""
    for name, query in named_queries().items():
        print(f"{name:30}{query.__doc__}")


@_command(
    "query",
    {
        "name": {
            **_required_option("see 'queries'"),
            "choices": named_queries(),
            "metavar": "NAME",
        },
        "data": _required_option("the data folder, with one Parquet table per name"),
        "output": {
            "help": "a folder for the whole result; default: show the first rows"
        },
    },
)
def _run_query(run: CommandContext) -> None:
    """Run one of the named queries over a data folder."""
    result = named_queries()[run.name](run.spark, run.data)
    if run.output:
        write_table(result, run.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tagloom", description="Learn to tag questions, and tag them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, kwargs in options.items():
            subparser.add_argument(f"--{option}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    run = build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    try:
        run.command(run)
    except (ModelError, schemas.SchemaError) as error:
        raise SystemExit(f"tagloom: {error}") from error
