"""Test that every operator handles empty input, column name conflicts and task retries."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from rowferry.llm.decontamination import find_benchmark_leaks
from rowferry.llm.language import fit_languages, identify_languages
from rowferry.llm.lines import remove_common_lines
from rowferry.llm.mixing import Level, Recipe, mix_sources
from rowferry.llm.quality import fit_bands, evaluate_quality, compute_text_metrics
from rowferry.llm.resampling import fit_importance, resample_documents
from rowferry.llm.simhash import group_near_duplicates
from rowferry.llm.substrings import remove_repeated_passages
from rowferry.llm.suffixes import remove_repeated_bytes
from rowferry.llm.tokens import count_tokens
from rowferry.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import to_multiset, frame
from tests.llm.corpora import generate_text

SCHEMA = "doc_id bigint, text string, lang string"
ROWS = [
    (i, f"{generate_text(i % 3, 40)}\n{generate_text(i % 5, 12)}", "xy"[i % 2])
    for i in range(20)
]

# Intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMNS = """doc variant spans key position line count path place first high low bucket root node toxic id value
    label hash size turn handicap too_short
    _result _RESULT_ _doc _variant _attached _lines _leaf _cut _size _key0 _found a.b odd`name""".split()

OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, frame("doc_id long, toxic int", (0, 1), (1, 0)))
    ),
    "mixing": lambda docs: mix_sources(
        docs, Recipe([Level("lang")], corpus_share=1.5, max_epochs=2)
    ),
    "simhash": group_near_duplicates,
    "leaks": lambda docs: find_benchmark_leaks(
        docs, frame("item_id bigint, text string", (1, generate_text(1, 40)))
    ),
    "passages": remove_repeated_passages,
    "quality": lambda docs: evaluate_quality(
        docs, fit_bands(compute_text_metrics(docs))
    ),
    "suffixes": remove_repeated_bytes,
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "lines": remove_common_lines,
    "tokens": lambda docs: count_tokens(docs, "word_bpe_49k.json"),
    "resampling": lambda docs: resample_documents(
        docs, fit_importance(docs, docs.where("doc_id < 2")), percent=50
    ),
}


def fail_first_task_attempts(docs):
    """Return the same rows, but make every task fail on its first attempt."""

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")
        yield from batches

    return docs.mapInArrow(fail_first_attempt, docs.schema)


@pytest.fixture(scope="module")
def results():
    """Yield a future per operator with its output column types and rows for three inputs.

    The inputs are a baseline table, an empty table, and the baseline with conflicting columns and task failures.
    """
    baseline_df = frame(SCHEMA, *ROWS).coalesce(2)
    empty_df = frame(SCHEMA)

    def collect_output(operator, docs):
        result_df = operator(docs)
        return dict(result_df.dtypes), result_df.collect()

    def run_scenarios(operator):
        types, rows = collect_output(operator, baseline_df)
        extra_columns = [
            lit("mine").alias(name) for name in CONFLICTING_COLUMNS + list(types)[3:]
        ]
        return (
            (types, rows),
            collect_output(operator, empty_df),
            collect_output(
                operator,
                fail_first_task_attempts(baseline_df).select("*", *extra_columns),
            ),
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_scenarios, operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    (types, _), empty_result, _ = results[name].result()
    assert empty_result == (types, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_and_task_retries_do_not_affect_results(results, name):
    (types, expected), _, (actual_types, actual) = results[name].result()
    assert actual_types == types | dict.fromkeys(CONFLICTING_COLUMNS, "string") and len(
        actual[0]
    ) == len(actual_types)
    assert to_multiset(
        [row[column] for column in types] for row in actual
    ) == to_multiset(expected)
    assert {row[column] for row in actual for column in CONFLICTING_COLUMNS} == {"mine"}
