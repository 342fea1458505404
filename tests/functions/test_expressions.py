import re

from pyspark.sql.functions import expr, length

from rowferry.functions.clock import compute_clock_shift_end
from rowferry.functions.collections import (
    has_tenant,
    normalize_ids,
    format_sorted_ids,
    get_tenant_value,
)
from rowferry.functions.payloads import decode_payload
from rowferry.functions.references import (
    has_malformed_id,
    reference_id,
    classify_reference,
    replace_prefix,
)
from rowferry.functions.signing import (
    extract_certificate_fingerprint,
    extract_private_key,
)
from rowferry.functions.tokens import SECRET_PATTERN, derive_token
from rowferry.functions.translations import (
    has_content,
    get_translated_text,
    to_translation_map,
)
from tests.helpers import frame


def check(expression, expected, data_type="string"):
    """Assert that `expression` evaluates to `expected[value]` for each input in the `value` column."""
    df = frame(f"value {data_type}", *((value,) for value in expected))
    assert dict(df.select("value", expression).collect()) == expected


def test_translated_text_prefers_requested_language_then_shortest_and_lowest_key():
    check(
        get_translated_text("value", default="?"),
        {
            '{"fr_FR": "b", "en_US": "a"}': "a",
            '{"fr_FR": "b", "vi": "c", "de_DE": "d"}': "c",
            ' {"fr_FR":"b","de_DE":"\\u00e9"} ': "é",
            '{"en_US": "", "vi": "c"}': "",
            '{"en_US": "old", "en_US": "new"}': "new",
            "{}": "?",
            None: "?",
        },
    )


def test_invalid_or_non_object_json_is_treated_as_plain_text():
    # Synthetic malformed JSON.
    malformed = [
        '{"en_US": "cut',
        '{"en_US": "a"',
        '{"en_US": "a"} x',
        '{"en_US": "a"}}',
        '{"a":"b"},{"c":"d"}',
    ]
    non_objects = ["plain", "", "{'a': 'b'}", "12", '[{"en_US": "a"}]', "null"]
    check(
        get_translated_text("value"), {text: text for text in malformed + non_objects}
    )


def test_translated_text_options():
    check(
        get_translated_text("value", skip_empty=True),
        {'{"en_US": "", "vi": "c"}': "c", '{"en_US": ""}': ""},
    )
    check(
        get_translated_text("value", any_language=False),
        {'{"vi": "c"}': None, "plain": "plain"},
    )
    check(
        to_translation_map("value"), {"plain": {"en_US": "plain"}, "{}": {}, None: None}
    )
    check(
        has_content("value"),
        {None: False, "": False, " { } ": False, " ": True, '{"vi": ""}': True},
    )


def test_reference_ids_are_one_to_eighteen_ascii_digits():
    # Synthetic malformed references.
    malformed = ["a,+1", "a, 1", "a,1\n", "a,1,2", "a," + "9" * 19, "a,١"]
    check(
        reference_id("value"),
        {"a,7": 7, ",007": 7, "a,": None, "7": None} | dict.fromkeys(malformed),
    )
    check(reference_id("value", "a"), {"a,7": 7, "A,7": None, "ab,7": None})
    check(
        has_malformed_id("value"),
        dict.fromkeys(malformed, True) | dict.fromkeys(["a,7", "a,", "a", ""], False),
    )
    statuses = {"a,7": "ok", "": "empty", ",": "empty", "a,": "empty", None: None}
    check(
        classify_reference("value"),
        statuses | dict.fromkeys([*malformed, ",7", "a"], "malformed"),
    )


def test_prefixes_are_literal_and_replaced_once():
    check(
        replace_prefix("value", {"a_": "b_", "b_": "c_"}),
        {"a_a_": "b_a_", "b_": "c_", "ax": "ax", None: None},
    )


def test_payloads_are_decoded_only_from_strict_base64():
    decoded = {
        b"YWJj": b"abc",
        b"YW\r\n Jj\x0b": b"abc",
        b"YWI=": b"ab",
        b"": None,
        b" \n": None,
        None: None,
    }
    raw = [b"YWI", b"YWJj=", b"Y===", b"\xff\x00", b"YW\xa0Jj", b"YQ==YQ=="]
    check(
        decode_payload("value"),
        decoded | {content: content for content in raw},
        "binary",
    )


def test_large_payloads_are_decoded_without_truncation():
    check(length(decode_payload("value")), {b"YWJj\n" * 500_000: 1_500_000}, "binary")


def test_markers_are_extracted_from_non_utf8_bytes():
    # Synthetic signing files.
    fingerprints = {
        b"\xfeCERT:0123456789abcdef;": "0123456789abcdef",
        b"CERT:12;": None,
    }
    check(extract_certificate_fingerprint("value"), fingerprints, "binary")
    passwords = {
        b"\xe2KEY:0123456789abcdef:abc;": "abc",
        b"KEY:0123456789abcdef:;": "",
        b"KEY": None,
    }
    check(extract_private_key("value").lock, passwords, "binary")


def test_normalize_ids_removes_duplicates_and_nulls():
    df = frame("ids array<bigint>", ([10, None, 9, 10],), ([],), (None,))
    assert [
        row[0] for row in df.select(format_sorted_ids(normalize_ids("ids"))).collect()
    ] == ["9,10", "", ""]


def test_null_map_value_differs_from_missing_key():
    df = frame("tenant bigint", (1,), (2,), (3,), (None,)).withColumn(
        "cell", expr("map(1L, 5, 2L, NULL)")
    )
    actual = df.select(
        get_tenant_value("cell", "tenant"), has_tenant("cell", "tenant")
    ).collect()
    assert actual == [(5, True), (None, True), (None, False), (None, False)]


def test_clock_shifts_wrap_at_midnight():
    shifts_df = frame(
        "begins double, hours double",
        (8, 8),
        (16, 8),
        (22, 4),
        (0, 24),
        (9, 50),
        (None, -1.5),
    )
    shift_ends = shifts_df.select(*compute_clock_shift_end("begins", "hours")).collect()
    assert shift_ends == [(16, 1), (0, 2), (2, 2), (0, 1), (11, 3), (22.5, 1)]


def test_tokens_depend_on_secret_scope_and_key(spark):
    token_columns = [
        derive_token(secret, scope, "id")
        for secret, scope in (("a", "x"), ("b", "x"), ("a", "y"))
    ]
    tokens = [
        token
        for row in spark.range(50).select(*token_columns).collect()
        for token in row
    ]
    assert len(set(tokens)) == 150
    assert all(re.fullmatch("[0-9a-f]{32}", token) for token in tokens)


def test_explain_output_redacts_token_secret(spark, capsys):
    spark.range(1).select(derive_token("made up", "x", "id").alias("token")).explain(
        True
    )
    assert not re.search(SECRET_PATTERN, capsys.readouterr().out)
