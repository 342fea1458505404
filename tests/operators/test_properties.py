from datetime import date, datetime

import pytest

from rowferry.functions.references import reference_id
from rowferry.operators import fields, properties
from rowferry.sources.catalog import PROPERTY_VALUES
from tests.helpers import collect_ordered_by_id, frame, ids, rows


def make_properties_df(*overrides):
    """Build property rows with ascending ids, defaulting to integer field `f` on record 1."""
    defaults = {"model": "m", "field": "f", "type": "integer", "res_id": "m,1"}
    return frame(
        PROPERTY_VALUES.columns,
        *({"id": row_id, **defaults, **row} for row_id, row in enumerate(overrides, 1))
    )


@pytest.fixture
def records():
    return frame("model string, id bigint", ("m", 1), ("m", 2), ("other", 3))


def test_decode_properties_selects_value_column_by_type(records):
    raw_values = {
        "value_integer": 2,
        "value_float": 1.5,
        "value_datetime": datetime(2024, 1, 2, 23),
        "value_text": "t",
    }
    scalars = [
        {"type": field_type, **raw_values}
        for field_type in (
            "boolean",
            "integer",
            "monetary",
            "date",
            "datetime",
            "selection",
        )
    ]
    references = [
        {"type": "many2one", "relation": "m", "value_reference": ref}
        for ref in ("any,2", "other,3")
    ]
    decoded = properties.decode_properties(
        make_properties_df(*scalars, *references), records
    )
    non_null_values = [
        [value for value in struct if value is not None]
        for struct in collect_ordered_by_id(decoded, "value")
    ]
    assert non_null_values == [
        [True],
        [2],
        [1.5],
        [date(2024, 1, 2)],
        [datetime(2024, 1, 2, 23)],
        ["t"],
        [2],
        [],
    ]


def test_tenant_specific_null_overrides_shared_value():
    data = [
        (1, None, 8),
        (1, None, 9),
        (1, 2, 5),
        (1, 2, None),
        (1, 41, 4),
        (2, None, None),
        (3, 1, 6),
    ]
    rows_with_ids = ((row_id, *row) for row_id, row in enumerate(data))
    values = frame(
        "id bigint, record bigint, company_id bigint, value int", *rows_with_ids
    )
    assert rows(
        properties.properties_to_map(
            values, ["record"], properties.tenant_ids(ids(1, 2, 3))
        )
    ) == [
        (1, {1: 9, 2: None, 3: 9, 41: 4}),
        (2, {1: None, 2: None, 3: None}),
        (3, {1: 6}),
    ]


def test_tenant_ids_raises_instead_of_truncating_above_limit(spark):
    with pytest.raises(ValueError, match="tenants"):
        properties.tenant_ids(spark.range(properties.MAX_TENANTS + 1))


def test_column_to_tenant_map_copies_shared_value_to_all_tenants():
    df = frame(
        "id int, tenant bigint, value bigint",
        (1, None, 7),
        (2, 2, 8),
        (3, 1, 0),
        (4, 1, None),
        (5, 9, 7),
    )
    result = properties.column_to_tenant_map(
        df, "value", "tenant", properties.tenant_ids(ids(1, 2)), "cell"
    )
    assert collect_ordered_by_id(result, "cell") == [
        {1: 7, 2: 7},
        {2: 8},
        None,
        None,
        None,
    ]


def test_extract_defaults_upserts_latest_valid_default(records):
    df = make_properties_df(
        *({"res_id": None, "value_integer": value} for value in (1, 2, -1)),
        {"value_integer": 4}
    )
    first = properties.extract_defaults(
        df.where("id = 1"), records, "value_integer > 0", ids(1)
    )
    second = properties.extract_defaults(
        df, records, "value_integer > 0", ids(1), first.table
    )
    assert rows(second.table, "company_id", "property_id", "long_value") == [
        (None, 2, 2)
    ]
    assert rows(second.invalid, "id") == [(3,)]


def test_reference_properties_convert_to_column_or_inverse_links():
    references = [(None, "t,1"), (1, "t,"), (2, "t,2"), (2, "u,3"), (3, "t,2")]
    df = make_properties_df(
        *(
            {"company_id": company_id, "value_reference": ref}
            for company_id, ref in references
        )
    )
    field_rows = properties.get_field_rows(df, "m", "f")
    collapsed = properties.properties_to_column(
        ids(1, 2), field_rows, reference_id("value_reference"), "chosen", "source"
    )
    assert rows(collapsed, "id", "chosen", "source") == [(1, 3, 4), (2, None, None)]
    assert rows(properties.properties_to_links(field_rows, ids(1), "t", ids(2, 3))) == [
        (2, 1)
    ]


def test_convert_fields_once_isolates_malformed_field_and_skips_converted_fields(
    records,
):
    df = make_properties_df(
        {"company_id": 1, "value_integer": 5},
        {"company_id": 2, "type": "char", "value_text": "five"},
        {"res_id": "m,404"},
        {"res_id": None},
        {"field": "broken", "value_reference": "m,new_1"},
    )
    layout = fields.TableLayout({"m": "owners"}, "others", {"owners": ["id"]})
    first = fields.convert_fields_once(df, records, ids(1, 2), layout)
    assert rows(first.ledger) == [("m", "f", 1, 1, "f_by_company", "properties")]
    owners = fields.attach_maps(
        ids(1, 2),
        first.values,
        first.columns["owners"],
        properties.tenant_ids(ids(1, 2)),
    )
    assert collect_ordered_by_id(owners, "f_by_company") == [
        {1: (5, None), 2: (None, "five")},
        None,
    ]

    second = fields.convert_fields_once(df, records, ids(1, 2), layout, first.ledger)
    assert rows(second.fields, "field", "status") == [
        ("broken", "failed"),
        ("f", "earlier"),
    ]
    assert rows(second.values) == [] and rows(second.ledger) == rows(first.ledger)
