"""End-to-end tests for jobs and saved models, from input paths to written outputs."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest

from tests.helpers import assert_rows, run_sql, collect_tuples, write_files
from tests.learnable_rows import FIRST_ID, LEARNABLE_TABLES, get_true_label
from tests.odd_rows import EDGE_CASE_TABLES
from textduet import cli
from textduet.plans import duplicates, entailment
from textduet.queries import sql, training
from textduet.sources.tables import read_table, table_path

pytestmark = pytest.mark.slow


def write_tsv(base_dir: Path, table: str, header: str) -> str:
    """Write the leading columns of a table in LEARNABLE_TABLES as a TSV input file."""
    rows = [row[: len(header.split())] for row in LEARNABLE_TABLES[table]]
    lines = [
        "\t".join(
            "" if value is None else " ".join(str(value).split()) for value in row
        )
        for row in rows
    ]
    return write_files(base_dir / table, {"1.tsv": ["\t".join(header.split()), *lines]})


def read_csv_output(path: str, table: str) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, Path(path, table).glob("*.csv")))


def compute_synthetic_accuracy(
    predictions: pd.DataFrame, key: str, n_classes: int
) -> float:
    synthetic = predictions[predictions[key] >= FIRST_ID]
    return (synthetic.prediction == get_true_label(synthetic[key], n_classes)).mean()


def test_inference_job_predicts_every_edge_case_pair(spark, odd_dir):
    predictions = training.inference_train_and_predict(spark, odd_dir)
    assert_rows(
        predictions.select("pair_index", "sentence1", "sentence2"),
        EDGE_CASE_TABLES["inference_test"],
    )
    for row in predictions.collect():
        assert (
            row.prediction == row.probability.index(max(row.probability))
            and len(row.probability) == 3
        )
        assert (
            row.predicted_label
            == ["entailment", "contradiction", "neutral"][int(row.prediction)]
        )


def test_inference_job_learns_negation_from_sample_tables(spark, small_dir):
    pdf = training.inference_train_and_predict(spark, small_dir).toPandas()
    assert (
        pdf[pdf.sentence2.str.contains(r"\bnever\b", na=False)].predicted_label
        == "contradiction"
    ).mean() > 0.5


def test_cli_parses_quoted_tabs_and_trains_on_all_rows_with_sample_fraction_one(
    spark, tmp_path, capsys
):
    synthetic_rows = [
        row for row in LEARNABLE_TABLES["inference_train"] if row[0] >= FIRST_ID
    ][:150]
    lines = [
        f'{index}\t"{sentence1}\t"\t{sentence2}\t{label}'
        for index, sentence1, sentence2, label in synthetic_rows
    ]
    train_path = write_files(
        tmp_path / "train",
        {"1.tsv": ['"index"\tsentence1\tsentence2\t"gold_label"', *lines]},
    )
    path_args = [
        "--train",
        train_path,
        "--test",
        train_path,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(
        [
            "run",
            "inference",
            *path_args,
            "--format",
            "quoted-tsv",
            "--sample-fraction",
            "1",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert (
        report["training_rows"],
        report["sampled_rows"],
        report["defaulted_labels"],
    ) == (150, 150, 0)
    assert (
        compute_synthetic_accuracy(
            read_csv_output(report["output"], "predictions"), "pair_index", 3
        )
        >= 0.9
    )
    with pytest.raises(SystemExit, match="sample-fraction"):
        cli.main(["run", "entailment", *path_args, "--sample-fraction", "0.5"])


def test_inference_job_scores_every_line_of_quoted_input_files(spark, small_dir):
    pdf = training.inference_job_from_files(spark, small_dir).toPandas()
    is_data = "starts_with(file_name, 'inference_') AND line_no > 1 AND trim(line_text, ' ' || chr(9)) <> ''"
    lines = run_sql(
        f"SELECT file_name, line_no FROM quoted_lines WHERE {is_data}", small_dir
    )
    assert sorted(zip(pdf.file_name, pdf.line_no)) == sorted(collect_tuples(lines))
    train = pdf[pdf.dataset == "train"]
    test = pdf[pdf.dataset == "test"]
    assert (pdf.n_fitted == len(train)).all() and test[
        ["label", "label_defaulted"]
    ].isna().all(axis=None)
    assert (
        0 < train.label_defaulted.mean() < 0.1
        and (train.label == train.prediction).mean() >= 0.65
    )
    assert (
        test[test.sentence2.str.contains(r"\bnever\b", na=False)].prediction == 1
    ).mean() > 0.5


def test_duplicate_probabilities_correlate_with_token_overlap(spark, small_dir):
    predictions = training.duplicate_train_and_predict(spark, small_dir)
    assert_rows(
        predictions.drop("prediction", "probability"),
        collect_tuples(read_table(spark, small_dir, "question_test")),
    )
    overlaps = run_sql(
        f"SELECT id, token_overlap FROM {sql.questions('question_test')}", small_dir
    ).to_pandas()
    pdf = predictions.toPandas().merge(overlaps)
    assert (pdf.prediction == (pdf.probability.str[1] > 0.5)).all()
    assert pdf.probability.str[1].rank().corr(pdf.token_overlap.rank()) >= 0.5


def test_duplicate_job_runs_from_cli(spark, tmp_path, capsys):
    train_path = write_tsv(
        tmp_path, "question_train", "id qid1 qid2 question1 question2 is_duplicate"
    )
    test_path = write_tsv(tmp_path, "question_test", "id question1 question2")
    cli.main(
        [
            "run",
            "duplicates",
            "--train",
            train_path,
            "--test",
            test_path,
            "--output",
            f"{tmp_path}/out",
            "--format",
            "tsv",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    (train_metrics,) = read_csv_output(
        report["output"], "training_metrics"
    ).itertuples()
    assert (
        train_metrics.n_rows
        == report["sampled_rows"] - report["sampled_rows_with_unusable_label"]
        > 0
    )
    assert 0.5 <= train_metrics.auc <= 1 and len(report["prepared_rows"]) == 5
    (best,) = (
        read_csv_output(report["output"], "grid_search").query("is_best").itertuples()
    )
    assert (report["penalty"], report["l1_share"], report["threshold"]) == (
        best.penalty,
        best.l1_share,
        0.5,
    )
    assert read_csv_output(report["output"], "training_roc_points").tpr.max() == 1
    predictions = read_csv_output(report["output"], "predictions")
    assert sorted(predictions.id) == [
        row[0] for row in LEARNABLE_TABLES["question_test"]
    ]
    assert compute_synthetic_accuracy(predictions, "id", 2) >= 0.9


def test_entailment_job_reports_train_and_test_metrics(spark, learnable_dir):
    summary = (
        training.entail_train_and_evaluate(spark, learnable_dir)
        .toPandas()
        .set_index("metric")
    )
    assert (
        summary.shape == (9, 2)
        and summary.notna().all(axis=None)
        and summary.test.AUC >= 0.9
    )
    for _, values in summary.items():
        assert [
            values.MAE,
            values.RMSE**2,
            1 - values.Accuracy,
            1 - values.Recall,
        ] == pytest.approx([values.MSE] * 4)


def test_entailment_job_meets_minimum_auc_on_sample_tables(spark, small_dir):
    auc = (
        training.entail_train_and_evaluate(spark, small_dir)
        .where("metric = 'AUC'")
        .first()
    )
    assert min(auc.training, auc.test) >= 0.65


def test_entailment_job_without_test_labels(spark, tmp_path):
    train_path = write_tsv(tmp_path, "entail_train", "index sentence1 sentence2 label")
    test_path = write_tsv(tmp_path, "entail_test", "index sentence1 sentence2")
    result = entailment.train_and_evaluate(
        spark, train_path, test_path, str(tmp_path / "out"), "tsv"
    )
    assert "label:int" in result.report["schemas"]["Training"]
    n_unlabelled = sum(
        label not in (0, 1) for *_, label in LEARNABLE_TABLES["entail_train"]
    )
    assert result.report["skipped_rows"]["Training"] == n_unlabelled
    summary = read_csv_output(result.path, "metrics_summary")
    assert summary.training.notna().all() and summary.test.isna().all()
    for table in ("confusion_matrix", "roc_points", "precision_recall_points"):
        assert set(read_csv_output(result.path, table).dataset) == {"Training"}
    for table in ("prediction_histogram", "probability_histogram"):
        assert (
            read_csv_output(result.path, table)
            .groupby("dataset")
            .n_rows.sum()
            .to_dict()
            == result.report["rows"]
        )
    assert (
        len(read_csv_output(result.path, "feature_importance")) == 15
        and len(read_csv_output(result.path, "key_metrics")) == 10
    )


def test_reloaded_model_reproduces_scores_and_detects_negation(spark, small_dir):
    scored = training.score_with_saved_model(spark, small_dir).toPandas()
    pdf = scored.merge(
        read_table(spark, small_dir, "inference_test").toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (
        pdf.probability.map(list).tolist()
        == pdf.probability_before_save.map(list).tolist()
    )
    assert (
        pdf[pdf.sentence2.str.contains(r"\bnever\b", na=False)].prediction == 1
    ).mean() > 0.5


def test_job_raises_on_empty_training_data(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="no usable rows"):
        duplicates.train_model(
            spark, table_path(empty_dir, "question_train"), str(tmp_path)
        )
