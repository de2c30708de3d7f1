from pathlib import Path

import numpy as np
import pytest

from mailwinnow.cli import main
from mailwinnow.jobs.training_data import apply_verdicts, validate_for_training
from mailwinnow.models.store import load_model
from mailwinnow.queries import inputs
from mailwinnow.queries.new_mail_sql import MERGE_VERDICTS
from mailwinnow.sources.versions import KeyedTable, StoredTable
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, to_tuples, run_sql


def get_corpus_words(folder):
    """Return the words of all cleaned cells except the ratio, whose formatting is unspecified."""
    cells = [
        str(cell)
        for record in brute_force.cleaned_records(folder)
        for cell in record[:-1]
    ]
    cells += [*made_up.HEADER, "url_count", "special_symbol_ratio"]
    return {
        word for cell in cells for word in brute_force.words(cell, made_up.STOP_WORDS)
    }


def test_cli_prints_cost_path(spark, odd_tables, capsys):
    main(
        [
            "cost-path",
            f"{odd_tables}/mails.parquet",
            "--kernel",
            "rbf",
            "--costs",
            "2",
            "0.5",
        ]
    )
    cells = [
        line.split("|")[1]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert [cell.strip() for cell in cells] == ["c", "0.5", "2.0"]


def test_validation_reports_missing_column_and_quarantines_invalid_labels(
    spark, tmp_path
):
    rows = [(1, None, "spam"), (2, "a", "SPAM"), (3, "b", None)]
    mails = spark.createDataFrame(rows, "mail_id long, message string, spam_ham string")
    folders = f"{tmp_path}/training", f"{tmp_path}/quarantine"
    with pytest.raises(ValueError, match="missing column 'spam_ham'"):
        validate_for_training(mails.drop("spam_ham"), *folders)
    validate_for_training(mails, *folders)
    training, quarantined = (StoredTable(spark, folder).read() for folder in folders)
    assert to_tuples(training) == [(1, "", True, "spam", "ok")]
    statuses = quarantined.select("mail_id", "status")
    assert_same_rows(statuses, [(2, "unknown_label"), (3, "missing_label")])


def test_verdict_merge_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    mails = inputs.mails(spark, odd_tables)
    inbox = inputs.inbox(spark, odd_tables)
    verdicts = inputs.verdicts(spark, odd_tables)
    late = verdicts.where("verdict_id >= 90")
    early = verdicts.where("verdict_id < 90")
    for batch in (late, early, early):
        merged = apply_verdicts(
            mails, inbox, batch, f"{tmp_path}/table", f"{tmp_path}/quarantine"
        )
    assert_same_rows(merged, run_sql(MERGE_VERDICTS, odd_tables))
    rejected_sql = """
        SELECT DISTINCT verdict_id,
            if(spam_ham IN ('spam', 'ham'), 'unknown_mail', 'unusable_label')
        FROM verdicts WHERE coalesce(spam_ham, '') NOT IN ('spam', 'ham')
            OR mail_id NOT IN (SELECT mail_id FROM mails UNION SELECT mail_id FROM inbox)
    """
    quarantined = KeyedTable(spark, f"{tmp_path}/quarantine", "verdict_id").read()
    assert_same_rows(
        quarantined.select("verdict_id", "reason"), run_sql(rejected_sql, odd_tables)
    )


def test_cli_embed_refresh_and_lookup(spark, odd_tables, tmp_path, capsys):
    (tmp_path / "mail.csv").write_text("Message\nHello <b>there</b> world\n")
    model_path = f"{tmp_path}/model"
    main(
        [
            "embed",
            f"{tmp_path}/mail.csv",
            f"{tmp_path}/cleaned",
            model_path,
            "--dimension",
            "4",
        ]
    )
    main(["refresh", f"{odd_tables}/inbox.parquet", model_path])
    main(["lookup", model_path, "world", "prizea", "there"])
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|world|true|" in output
        and "|prizea|true|" in output
        and "|there|false|NULL|" in output
    )


def test_cli_classifies_with_custom_labels_and_options(spark, tmp_path, capsys):
    records = [
        f"{n},{('dear colleague', 'free prize')[n % 2]} w{n},{n % 2}\n"
        for n in range(40)
    ]
    lines = ["Message ID,Message,Spam/Ham\n", *records, "40,x,spam"]
    (tmp_path / "mail.csv").write_text("".join(lines))
    options = "--labels 0 1 --seed 7 --shares 2 1 1 --target 1.1 --folds 2"
    grid = "--costs 5 --gammas 0.5 --kernels linear"
    main(
        [
            "classify",
            f"{tmp_path}/mail.csv",
            f"{tmp_path}/model",
            *options.split(),
            *grid.split(),
        ]
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|20|10|10|true|1.0|5.0|0.5|linear|1.0|svm|1.0|" in output
    new_mails = spark.createDataFrame(
        [(1, "a free prize"), (2, "dear all")], ["mail_id", "text"]
    )
    predictions = load_model(spark, f"{tmp_path}/model").predict(new_mails)
    assert_same_rows(predictions.select("mail_id", "prediction"), [(1, "1"), (2, "0")])


def test_cli_stores_records_with_custom_labels(spark, tmp_path):
    records = [
        f"{n},{('dear colleague', 'free prize')[n % 2]} w{n},{n % 2}\n"
        for n in range(40)
    ]
    lines = ["Message ID,Message,Spam/Ham\n", *records, "40,x,"]
    (tmp_path / "mail.csv").write_text("".join(lines))
    options = "--labels 0 1 --folds 2 --costs 5 --kernels linear --min-df 2 --max-words 2".split()
    path_args = (
        f"{tmp_path}/mail.csv",
        f"{tmp_path}/model",
        "--records",
        f"{tmp_path}/records",
    )
    main(["classify", *path_args, *options])
    stored = StoredTable(spark, f"{tmp_path}/records").read()
    predictions = stored.select("record_id", "label", "nb_prediction", "svm_prediction")
    assert_same_rows(predictions, [(str(n), *[str(n % 2)] * 3) for n in range(40)])
    expected_split_folds = {("train", 0), ("train", 1), ("val", None), ("test", None)}
    assert set(to_tuples(stored.select("split", "fold"))) == expected_split_folds
    assert {row[6:] for row in to_tuples(stored)} == {(6, False, 5.0, "linear", "svm")}
