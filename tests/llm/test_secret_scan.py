"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col

from tests.llm.support import corpus, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    records,
    sample_dir,
    collect_tuples,
)
from tillhouse.llm.forest import train_forest
from tillhouse.llm.jobs import read_corpus_table, secret_findings
from tillhouse.llm.secret_examples import train_default_filter
from tillhouse.llm.secret_scan import (
    REDACTION_MARKER,
    build_corpus_dictionary,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)

FINDING_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)


def random_string(seed, length, alphabet="0123456789abcdef"):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return train_default_filter(read_corpus_table(spark, sample_dir("sf0.01")))


def test_forest_expression_matches_mllib_probabilities(spark, tmp_path):
    points = np.random.default_rng(0).random((400, 3))
    train_df = create_df(
        spark,
        "features array<double>, label double",
        [(list(p[:2]), float(p.sum() > 1.5)) for p in points],
    )
    forest = train_forest(train_df, n_trees=5, depth=4, path=str(tmp_path / "model"))
    scored_df = train_df.select(
        forest.probability(col("features")), array_to_vector("features")
    ).toDF("ours", "features")
    predictions_df = RandomForestClassificationModel.load(
        str(tmp_path / "model")
    ).transform(scored_df)
    np.testing.assert_allclose(
        *np.array(
            collect_tuples(predictions_df, "ours", vector_to_array("probability")[1])
        ).T
    )


def test_default_filter_distinguishes_unseen_secrets_from_benign_strings(spark, model):
    alphanumeric = string.ascii_letters + string.digits
    secret_lines = [
        line
        for n in range(20)
        for line in (
            f'export API_KEY="{random_string(n, 32)}"',
            f"curl -H 'Authorization: Bearer {random_string(n, 48, alphanumeric)}'",
            f"client_secret: {random_string(n, 24, alphanumeric)}",
            f"db.password={random_string(n, 12, alphanumeric)}",
            f"I pasted svc_{random_string(n, 36, alphanumeric)} by mistake",
        )
    ]
    benign_lines = [
        line
        for n in range(20)
        for line in (
            f"fixed in commit {random_string(n, 40)}",
            f"sha256: {random_string(n, 64)}",
            f"order number {random_string(n, 18, string.digits)} has shipped",
            f"see https://example.org/articles/how-to-brew-tea/{n}",
            ('api_key = "your_api_key_goes_here"', "internationalization is hard")[
                n % 2
            ],
        )
    ]
    results = sorted(
        collect_tuples(
            scan_secrets(corpus(spark, enumerate(secret_lines + benign_lines)), model),
            "doc_id",
            "findings",
        )
    )
    assert all(findings for _, findings in results)
    flagged = [
        any(finding["is_secret"] for finding in findings) for _, findings in results
    ]
    assert np.mean(flagged[: len(secret_lines)]) >= 0.95
    assert np.mean(flagged[len(secret_lines) :]) <= 0.02


def test_job_redacts_only_injected_tokens_without_python_udfs_or_shuffle(spark, model):
    result_df = secret_findings(spark, sample_dir("sf0.01"), model=model)
    texts = dict(
        collect_tuples(read_corpus_table(spark, sample_dir("sf0.01")), "doc_id", "text")
    )
    expected = {
        doc_id: re.sub('(?i)(?<=token = ")[0-9a-f]{40}', REDACTION_MARKER, text)
        for doc_id, text in texts.items()
    }
    assert dict(collect_tuples(result_df, "doc_id", "redacted")) == expected != texts
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_handles_edge_cases_and_document_with_many_secrets(spark, model):
    lines = [f'é\U0001f600 token = "{random_string(n, 40)}"' for n in range(3000)]
    secret_rows = [(1, "\n".join(lines)), (None, lines[0]), *[(2, lines[0][:-1])] * 2]
    redacted_rows = [
        (doc_id, re.sub("[0-9a-f]{40}", REDACTION_MARKER, text))
        for doc_id, text in secret_rows
    ]
    assert_same_rows(
        redact_secrets(corpus(spark, secret_rows + make_edge_case_rows()), model),
        corpus(spark, redacted_rows + make_edge_case_rows()),
    )
    [row] = records(scan_secrets(corpus(spark, secret_rows[:1]), model))
    spans = [(finding["start"], finding["end"]) for finding in row["findings"]]
    assert spans == [
        match.span() for match in re.finditer("[0-9a-f]{40}", secret_rows[0][1])
    ]


def test_custom_filter_learns_benign_path_from_labels(spark):
    path_labels = {"tests/data.py": False, "src/app.py": True, None: True}
    findings = [
        (path, "key=", random_string(n, 32), None, is_secret)
        for n in range(60)
        for path, is_secret in path_labels.items()
    ]
    custom_model = train_secret_filter(
        create_df(spark, FINDING_SCHEMA, [*findings, (None,) * 5]),
        [],
        max_findings=150,
        n_trees=31,
    )
    docs = corpus(
        spark,
        [
            (n, f"key={random_string(-1, 32)}", None, path)
            for n, path in enumerate(path_labels)
        ],
    )
    scores = [
        score
        for _, (score,) in sorted(
            collect_tuples(scan_secrets(docs, custom_model), "doc_id", "findings.score")
        )
    ]
    assert scores[0] < 0.5 < min(scores[1:])


def test_empty_tables(spark, model):
    assert (
        collect_tuples(
            scan_secrets(corpus(spark, []), train_default_filter(corpus(spark, [])))
        )
        == []
    )
    assert build_corpus_dictionary(
        corpus(spark, [(1, "tea jam jam Ale to"), (2, None)])
    ) == ["jam", "tea"]
    with pytest.raises(ValueError, match="verdict"):
        train_secret_filter(create_df(spark, FINDING_SCHEMA, []), [])
