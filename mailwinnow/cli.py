"""Clean, embed and classify mail with Spark."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mailwinnow.jobs.backtest import backtest
from mailwinnow.jobs.classify import (
    Settings,
    classify_csv,
    classify_records,
    explain_mails,
    naive_bayes_from_raw_csv,
    score_mails,
)
from mailwinnow.jobs.clean import audit_csv, clean_csv
from mailwinnow.jobs.embed import embed_csv, embed_messages
from mailwinnow.jobs.label_audit import audit_labels
from mailwinnow.jobs.label_texts import apply_labels, label_texts
from mailwinnow.jobs.staged import STAGES, StagedRun
from mailwinnow.models.cost_path import PATH_COSTS, cost_path
from mailwinnow.models.documents import prepare_archive_documents
from mailwinnow.models.multiclass import MulticlassNaiveBayes
from mailwinnow.models.naive_bayes import N_REASONS, NaiveBayes
from mailwinnow.models.neighbours import N_NEIGHBOURS, nearest_words
from mailwinnow.models.selection import COSTS, svm_grid
from mailwinnow.models.store import load_model
from mailwinnow.models.svm import Svm
from mailwinnow.models.svm.gamma import GAMMAS
from mailwinnow.models.svm.kernels import KERNELS
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.models.word2vec import Word2Vec
from mailwinnow.operators.evaluation import accuracy_by, label_report
from mailwinnow.operators.verdicts import once_per_mail
from mailwinnow.session import build_session
from mailwinnow.sources.tables import collect_stop_words, english_stop_words
from mailwinnow.sources.versions import StoredTable
from mailwinnow.streaming.exports import MergeExports
from mailwinnow.streaming.inbox import ScoreInbox

Arguments = argparse.Namespace

_PATHS = {
    "input": "a raw CSV file or a folder of them",
    "cleaned": "the folder of the cleaned CSV",
    "model": "the folder of the model",
    "archive": "a Parquet table of labelled mail",
    "texts": "a Parquet table of texts",
    "inbox": "a Parquet table or folder of new mail",
    "output": "the folder for the results",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its report if it has one."""
    args = _build_parser().parse_args(argv)
    report = args.run(build_session("mailwinnow"), args)
    if report is not None:
        report.show(1000, truncate=False)


def _run_clean(spark: SparkSession, args: Arguments) -> None:
    """Clean raw CSV, add two spam features to each record, and print the output path."""
    paths = args.input, args.cleaned, args.scrubbed
    print(clean_csv(spark, *paths, args.image_links, args.table, args.plain))


def _run_audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine ragged CSV records and show the files that fail the check."""
    return audit_csv(spark, args.input, args.output).where("NOT ok")


def _run_embed(spark: SparkSession, args: Arguments) -> None:
    """Clean raw CSV, then train word vectors on its cells and save them."""
    estimator = Word2Vec(args.dimension, args.window, args.min_count)
    stop_words = _load_stop_words(spark, args)
    embed_csv(spark, args.input, args.cleaned, args.model, stop_words, estimator)


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Continue training saved word vectors on new mail."""
    model = load_model(spark, args.model)
    mails = once_per_mail(spark.read.parquet(args.inbox))
    stop_words = _load_stop_words(spark, args)
    embed_messages(
        mails, args.model, stop_words, Word2Vec(model.dimension), start=model
    )


def _run_lookup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the saved vectors for the given words."""
    words_df = spark.createDataFrame([(word,) for word in args.words], "word string")
    return load_model(spark, args.model).lookup(words_df)


def _run_similar(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the nearest neighbours of the given words, using the saved vectors."""
    words_df = spark.createDataFrame([(word,) for word in args.words], "word string")
    neighbours_df = nearest_words(load_model(spark, args.model), words_df, args.top)
    return neighbours_df.orderBy("word", "place")


def _run_naive_bayes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean raw CSV and report the accuracy of Naive Bayes on it."""
    return naive_bayes_from_raw_csv(spark, args.input, model_folder=args.model)


def _run_backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest Naive Bayes month by month, training only on earlier mail."""
    estimator = NaiveBayes(Tfidf(args.min_df, args.max_words))
    return backtest(spark.read.parquet(args.archive), estimator)


def _run_cost_path(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how an SVM fits and generalises across a range of cost (C) values."""
    documents = prepare_archive_documents(spark.read.parquet(args.archive))
    vectoriser = Tfidf(args.min_df, args.max_words)
    return cost_path(documents, args.costs, Svm(kernel=args.kernel), vectoriser)


def _run_audit_labels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save and count archived mails whose label disagrees with the out-of-fold prediction."""
    estimator = NaiveBayes(Tfidf(args.min_df, args.max_words))
    audit_df = audit_labels(spark.read.parquet(args.archive), args.output, estimator)
    return audit_df.groupBy("label", "suspect").count()


def _run_label(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a multiclass classifier, save the model and its predictions, and show the accuracy."""
    estimator = MulticlassNaiveBayes(Tfidf(args.min_df, args.max_words))
    texts_df = spark.read.parquet(args.texts)
    column_names = args.columns
    predictions_df = label_texts(texts_df, *column_names, args.model, estimator)
    saved_df = StoredTable(spark, args.output).replace(predictions_df)
    report_fn = label_report if args.by_label else accuracy_by
    return report_fn(saved_df.dropna(subset="label"), "split")


def _run_apply_labels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Label each row of another table with the model saved by `label`, and count the labels."""
    texts_df = spark.read.parquet(args.texts)
    predictions_df = apply_labels(texts_df, *args.columns, args.model)
    return (
        StoredTable(spark, args.output)
        .replace(predictions_df)
        .groupBy("prediction")
        .count()
    )


def _classify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune Naive Bayes and an SVM on cleaned CSV, then save and test the better model."""
    gammas = [gamma if gamma in GAMMAS else float(gamma) for gamma in args.gammas]
    settings = Settings(
        args.labels,
        args.seed,
        args.shares,
        args.target,
        svm_grid(args.costs, gammas, args.kernels),
        args.folds,
        Tfidf(args.min_df, args.max_words),
    )
    if not args.records:
        return classify_csv(spark, args.cleaned, args.model, settings)
    records_df = classify_records(spark, args.cleaned, args.model, settings)
    group_columns = ["chosen", "split", "label", "nb_prediction", "svm_prediction"]
    return (
        StoredTable(spark, args.records)
        .replace(records_df)
        .groupBy(group_columns)
        .count()
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Classify a table of new mail with a saved model."""
    score_mails(spark.read.parquet(args.inbox), args.model, args.output)


def _run_explain(spark: SparkSession, args: Arguments) -> None:
    """List the terms that explain a saved Naive Bayes model's prediction for each new mail."""
    inbox = spark.read.parquet(args.inbox)
    explain_mails(inbox, args.model, args.output, args.top)


def _run_stages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scrub, clean, tokenise, embed and classify, skipping completed stages."""
    pipeline = StagedRun(spark, args.input, args.output, _load_stop_words(spark, args))
    return pipeline.run(args.until)


def _run_watch_exports(spark: SparkSession, args: Arguments) -> None:
    """Clean new exports in a folder and merge them into a stored table."""
    MergeExports(spark, args.output, args.input).start(args.every).awaitTermination()


def _run_watch_inbox(spark: SparkSession, args: Arguments) -> None:
    """Classify new mail in a folder, scoring each mail once."""
    job = ScoreInbox(spark, args.output, args.inbox, args.model)
    job.start(args.every).awaitTermination()


def _load_stop_words(spark: SparkSession, args: Arguments) -> list[str]:
    if args.stop_words:
        return collect_stop_words(spark.read.parquet(args.stop_words))
    return english_stop_words()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailwinnow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATHS[path_arg])
        return subparser

    clean = add_command("clean", _run_clean, "input", "cleaned")
    clean.add_argument("--scrubbed", help="keep the scrubbed copies in this folder")
    clean.add_argument(
        "--table", help="keep this table of the catalog pointed to the output"
    )
    clean.add_argument(
        "--plain", action="store_true", help="write directly into a new folder"
    )
    clean.add_argument(
        "--image-links", action="store_true", help="replace cells by their images"
    )
    add_command("audit", _run_audit, "input", "output")
    embed = add_command("embed", _run_embed, "input", "cleaned", "model")
    embed.add_argument("--dimension", type=int, default=Word2Vec.dimension)
    embed.add_argument("--window", type=int, default=Word2Vec.window)
    embed.add_argument("--min-count", type=int, default=Word2Vec.min_count)
    refresh = add_command("refresh", _run_refresh, "inbox", "model")
    add_command("lookup", _run_lookup, "model").add_argument("words", nargs="+")
    similar = add_command("similar", _run_similar, "model")
    similar.add_argument("words", nargs="+")
    similar.add_argument(
        "--top", type=int, default=N_NEIGHBOURS, help="neighbours per word"
    )
    add_command("naive-bayes", _run_naive_bayes, "input").add_argument(
        "--model", help="store it here"
    )
    classify = add_command("classify", _classify, "cleaned", "model")
    label = add_command("label", _run_label, "texts", "model", "output")
    label.add_argument(
        "--columns", nargs=3, required=True, metavar=("ID", "TEXT", "LABEL")
    )
    label.add_argument(
        "--by-label", action="store_true", help="show precision and recall instead"
    )
    apply = add_command("apply-labels", _run_apply_labels, "texts", "model", "output")
    apply.add_argument("--columns", nargs=2, required=True, metavar=("ID", "TEXT"))
    cost_path_parser = add_command("cost-path", _run_cost_path, "archive")
    cost_path_parser.add_argument("--costs", nargs="+", type=float, default=PATH_COSTS)
    cost_path_parser.add_argument("--kernel", choices=KERNELS, default=Svm.kernel)
    for command in (
        classify,
        label,
        cost_path_parser,
        add_command("backtest", _run_backtest, "archive"),
        add_command("audit-labels", _run_audit_labels, "archive", "output"),
    ):
        command.add_argument(
            "--min-df", type=int, default=Tfidf.min_df, help="ignore rarer terms"
        )
        command.add_argument(
            "--max-words", type=int, default=Tfidf.max_words, help="per term"
        )
    add_option = classify.add_argument
    add_option(
        "--records",
        help="store each record's split, fold and predictions in this folder",
    )
    add_option("--labels", nargs=2, default=Settings.labels, metavar=("HAM", "SPAM"))
    add_option("--seed", type=int, default=Settings.seed, help="the seed of the split")
    add_option(
        "--shares",
        nargs=3,
        type=int,
        default=Settings.shares,
        metavar=("TRAIN", "VAL", "TEST"),
    )
    add_option(
        "--target",
        type=float,
        default=Settings.target,
        help="retrain Naive Bayes below this",
    )
    add_option("--costs", nargs="+", type=float, default=COSTS)
    add_option("--gammas", nargs="+", default=GAMMAS, help="scale, auto or numbers")
    add_option("--kernels", nargs="+", choices=KERNELS, default=KERNELS)
    add_option("--folds", type=int, default=Settings.n_folds)
    add_command("score", _score, "inbox", "model", "output")
    explain = add_command("explain", _run_explain, "inbox", "model", "output")
    explain.add_argument("--top", type=int, default=N_REASONS, help="terms per mail")
    stages = add_command("stages", _run_stages, "input", "output")
    stages.add_argument("--until", choices=STAGES, default=STAGES[-1])
    for command in (embed, refresh, stages):
        command.add_argument(
            "--stop-words", help="a Parquet table with the column `word`"
        )
    for command in (
        add_command("watch-exports", _run_watch_exports, "input", "output"),
        add_command("watch-inbox", _run_watch_inbox, "inbox", "model", "output"),
    ):
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    return parser
