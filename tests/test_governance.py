"""Tests for column tags, access policies and text screening. All names, card and phone numbers, and messages are synthetic."""

import hashlib
import re
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.support import (
    collect_multiset,
    append_to_table,
    create_df,
    run_sql,
    sample_dir,
    collect_tuples,
    utc,
)
from tillhouse.functions.masks import type_default
from tillhouse.operators.governance import (
    Access,
    AccessDenied,
    ColumnPolicy,
    Principal,
    RowGrant,
    apply_column_policy,
    apply_row_policy,
    apply_access_policies,
    tag_columns,
)
from tillhouse.operators.screening import scan_pii, screen_messages
from tillhouse.plans.governance import (
    CARD_POLICY,
    CHECKOUT_GRANTS,
    CHECKOUT_LOG_TAGS,
    governed_checkout_publish,
    response_pii_scan,
)
from tillhouse.plans.shared_sql import EVENTS, json_string


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def publish(spark, tmp_path):
    rows = [
        {
            "message_id": 1,
            "customer_id": "CUST_00042",
            "customer_name": " Zoë",
            "store_id": "S",
            "total_amount": 5.0,
        }
    ]
    append_to_table(
        tmp_path, "bronze_pos_events", [*rows, {"message_id": 2, "customer_id": "C042"}]
    )
    return lambda role, *columns: governed_checkout_publish(
        spark,
        str(tmp_path),
        output_dir=str(tmp_path / "out"),
        role=role,
        columns=columns,
    )


def test_tagged_columns_are_unmasked_masked_or_denied_by_role(publish):
    tagged_columns = ("customer_id", "customer_name", "store_id", "total_amount")
    assert collect_tuples(publish("data_lead", *tagged_columns)) == [
        ("CUST_00042", " Zoë", "S", 5.0),
        ("C042", None, None, None),
    ]
    assert collect_tuples(publish("analyst", *tagged_columns)) == [
        ("XXXXX0042", sha256(" Zoë"), "", 0.0),
        (sha256("C042"), None, "", 0.0),
    ]
    with pytest.raises(AccessDenied) as exc_info:
        publish("restricted", "message_id", "CUSTOMER_ID", "total_amount")
    assert exc_info.value.columns == ["CUSTOMER_ID", "total_amount"]


def test_restricted_role_cannot_filter_on_tagged_columns(publish):
    restricted_df = publish("restricted", "message_id")
    assert collect_tuples(restricted_df) == [(1,), (2,)]
    with pytest.raises(AnalysisException):
        restricted_df.filter("customer_id = 'C042'")


def test_audit_lists_persisted_column_tags(spark, tmp_path, publish):
    publish("analyst", "message_id")
    audit = spark.read.parquet(str(tmp_path / "out/tag_audit"))
    assert dict(collect_tuples(audit, "column_name", "tag_value")) == CHECKOUT_LOG_TAGS
    assert (
        "checkout_log",
        "total_amount",
        "double",
        "pii_classification",
        "financial_amount",
    ) in collect_tuples(audit)


def test_denies_access_when_tag_has_no_mask(spark):
    table = tag_columns(create_df(spark, "pin string", [("1",)]), {"pin": "secret"})
    with pytest.raises(AccessDenied):
        apply_column_policy(
            table, "anyone", ColumnPolicy({}, {}, default=Access.MASKED)
        )


def test_default_mask_value_for_each_data_type(spark):
    df = create_df(
        spark,
        "a decimal(5,2), b boolean, c date, d timestamp, e binary, f array<int>",
        [{}],
    )
    defaults = df.select(
        *(
            type_default(col(field.name), field.dataType).alias(field.name)
            for field in df.schema
        )
    )
    assert collect_tuples(defaults) == [
        (0, False, date(1970, 1, 1), utc("1970-01-01"), b"", None)
    ]


def test_row_grants_are_additive_and_deny_by_default(spark):
    table = create_df(spark, "store_id string", zip(["A", "B", "C", None]))
    grants = [
        RowGrant("area", stores=("A", "B")),
        RowGrant("area", own_store=True),
        RowGrant("own", own_store=True),
    ]
    assert collect_tuples(apply_row_policy(table, Principal("area", "B"), grants)) == [
        ("A",),
        ("B",),
    ]
    assert apply_row_policy(table, Principal("own"), grants).isEmpty()
    assert apply_row_policy(table, Principal("unheard of", "A"), grants).isEmpty()


def test_card_numbers_are_masked_before_user_filters(spark):
    rows = [
        ("S", "0000-1111-2222-4819"),
        ("S", "19"),
        ("S", None),
        ("T", "0000-1111-2222-3333"),
    ]
    table = tag_columns(
        create_df(spark, "store_id string, card_number string", rows),
        {"card_number": "card_number"},
    )
    view = apply_access_policies(
        table, Principal("store_manager", "S"), CHECKOUT_GRANTS, CARD_POLICY
    )
    assert collect_tuples(view, "card_number") == [
        ("XXXX-XXXX-XXXX-4819",),
        ("XXXX-XXXX-XXXX-19",),
        (None,),
    ]
    assert view.filter(col("card_number").startswith("0000")).isEmpty()


def test_redacts_card_and_phone_numbers_only_without_adjacent_digits(spark):
    expected = {
        "0000 1111-22223333,0000111122224444": (
            2,
            0,
            "XXXX-XXXX-XXXX-3333,XXXX-XXXX-XXXX-4444",
        ),
        "call +999-555-555-0100 $1\\": (0, 1, "call [PHONE] $1\\"),
        "0" * 20 + " +1-555-555-01000": (0, 0, "0" * 20 + " +1-555-555-01000"),
        "": (0, 0, ""),
    }
    assert collect_tuples(
        scan_pii(create_df(spark, "text string", zip(expected)), "text")
    ) == list(expected.values())


def test_pii_scan_matches_python_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    responses_sql = f"""SELECT event_id, session_id, {json_string("text")} AS text FROM {EVENTS}
        WHERE event_type = 'AGENT_COMPLETED' AND text IS NOT NULL"""
    expected = []
    for response in run_sql(responses_sql, data_dir).to_pylist():
        text, card_count = re.subn(
            r"(?<![0-9])([0-9]{4}[- ]?){3}([0-9]{4})(?![0-9])",
            r"XXXX-XXXX-XXXX-\2",
            response["text"],
        )
        text, phone_count = re.subn(
            r"\+[0-9]{1,3}(-[0-9]{3}){2}-[0-9]{4}(?![0-9])", "[PHONE]", text
        )
        expected.append(
            (
                response["event_id"],
                response["session_id"],
                card_count,
                phone_count,
                text,
            )
        )
    assert any(row[2] for row in expected) and any(row[3] for row in expected)
    assert sorted(collect_tuples(response_pii_scan(spark, data_dir))) == sorted(
        expected
    )


def test_injection_phrases_match_as_whole_words_once_per_pattern(spark):
    texts = [
        "IGNORE all\nprevious  instructions; drop\ttable x -- --",
        "ésystem prompt dumpé",
        "backdrop tablet",
        "drop table_1",
    ]
    matches = screen_messages(
        create_df(spark, "id int, text string", enumerate(texts)), "text"
    )
    expected = [
        (0, "IGNORE_PREVIOUS_INSTRUCTIONS"),
        (0, "DROP_TABLE"),
        (0, "SQL_COMMENT"),
        (1, "SYSTEM_PROMPT_DUMP"),
    ]
    assert collect_multiset(matches, "id", "matched_pattern") == dict.fromkeys(
        expected, 1
    )
