"""Test keyword-based SQL scanning and the naming rules."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakedeps.functions import names, sql_text
from tests.odd_lake import make_df

TABLE_REFERENCE_CASES = {
    "SELECT * FROM Bronze.A a JOIN Silver.B b ON a.k=b.k;": ["bronze.a", "silver.b"],
    "from gold.z a join bronze.y b join gold.z c": ["gold.z", "bronze.y", "gold.z"],
    "select * from (select x from bronze.a) t": ["bronze.a"],
    "with c as (select 1 from silver.s) select * from c": ["silver.s", "c"],
    "select * from (values (1))": ["values"],
    "/** from bronze.x\n * y **/ select 1 from bronze.a": ["bronze.a"],
    "select 1 from/**/bronze.a": [],
    "/* a /* b */ from bronze.x */": ["bronze.x"],
    "/* from bronze.x": ["bronze.x"],
    "/*/ from bronze.x */ from /*$1": ["/*$1"],
    "-- /*\nfrom bronze.x -- */\nfrom bronze.a": ["bronze.a"],
    "-/**/- from bronze.x": [],
    "  -- from bronze.x\n# from bronze.y\nfrom -- why\r\nbronze.a #- join gold.z": [
        "bronze.a"
    ],
    "from a-b join c-#d": ["a-b", "c-"],
    "select 'Brand#2' from bronze.a": [],
    "select * from #tmp\nwhere x=1": ["where"],
    "select 'copied from gold.x today'": ["gold.x"],
    "from bronze.a, bronze.b": ["bronze.a,"],
    "from bronze.a,bronze.b": ["bronze.a,bronze.b"],
    "select *from bronze.a 🚚from bronze.b fromage c": [],
    "select extract(year from SYSDATE), extract(day from to_date(d)) from erp.t": [
        "sysdate",
        "to_date",
        "erp.t",
    ],
    'from "BRONZE"."A" join `silver`.`b` join [gold].[c]': [
        '"bronze"."a"',
        "`silver`.`b`",
        "[gold].[c]",
    ],
    "from join bronze.a": ["join", "bronze.a"],
    "merge into gold.t using silver.s on 1=1; delete from gold.u;": ["gold.u"],
    "from\u00a0bronze.a\x1fjoin\u3000gold.É": ["bronze.a", "gold.é"],
    "-- x\x0cfrom bronze.a # y\u2028join gold.b -- z\x1cjoin silver.c": [
        "bronze.a",
        "gold.b",
        "silver.c",
    ],
    "select 1 from ;": [],
    "": [],
    None: [],
}


def evaluate_column_function(spark, column_fn, texts) -> list:
    return [
        row[0]
        for row in make_df(spark, "text STRING", zip(texts))
        .select(column_fn(F.col("text")))
        .collect()
    ]


def assert_expected_outputs(spark, column_fn, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases), strict=True))
        == cases
    )


def test_references(spark):
    assert_expected_outputs(spark, sql_text.references, TABLE_REFERENCE_CASES)


def test_source_references_preserve_order_and_duplicates(spark):
    cases = {
        "from b from sysdate from a from to_date(x) from b": ["b", "a", "b"],
        "select 1": [],
    }
    assert_expected_outputs(
        spark, lambda text: sql_text.source_references(sql_text.references(text)), cases
    )


def test_lake_references_match_substrings_and_are_sorted(spark):
    cases = {
        'from marigold.t join c.silver.u join goldxt join "gold".x join marigold.t': [
            "c.silver.u",
            "marigold.t",
        ]
    }
    assert_expected_outputs(
        spark, lambda text: sql_text.lake_references(sql_text.references(text)), cases
    )


def test_clean_text(spark):
    assert_expected_outputs(
        spark,
        sql_text.clean_text,
        {" F(a);\r\n\u2003-- b\n/**/C ": "f(a); c", "# only": "", None: None},
    )


def test_written_name(spark):
    cases = {
        'CREATE TABLE IF NOT EXISTS "Gold".`K`(a int)': "gold.k",
        "insert overwrite table silver.s select 1": "silver.s",
        "drop table if exists a; create view b": "a",
        "create table tables": "tables",
        'create table ""': "",
        "select * into t": None,
        "create table if": None,
        None: None,
    }
    assert_expected_outputs(spark, sql_text.written_name, cases)


def test_selects_all(spark):
    assert_expected_outputs(
        spark,
        sql_text.selects_all,
        dict.fromkeys(["select *, a", "(DISTINCT(*", "a.*"], True),
    )
    negative_cases = ["select count(*), 2 * 3 -- a.*", "select*", "a. *", "reselect *"]
    assert_expected_outputs(
        spark, sql_text.selects_all, dict.fromkeys(negative_cases, False)
    )


def test_script_name_strips_all_lowercase_sql_extensions(spark):
    assert_expected_outputs(
        spark,
        names.script_name,
        {"x.sql/a.sql_old.sql": "a_old", "B.SQL.sql": "B.SQL", "d/.sql": ""},
    )


def test_node_kind(spark):
    assert_expected_outputs(
        spark,
        names.node_kind,
        {"gold": "source", "": "source", "gold.": "gold", "rosegold.x": "other"},
    )


def test_long_pathological_inputs_are_fully_scanned_within_time_limit(spark):
    texts = [filler * 300_000 + " from gold.last" for filler in ("/* ", " ", "-;", "f")]
    start_time = time.monotonic()
    assert (
        evaluate_column_function(spark, sql_text.references, texts)
        == [["gold.last"]] * 4
    )
    assert time.monotonic() - start_time < 30


def tokenize_in_python(text: str) -> list[str]:
    stripped, position = "", 0
    while position < len(text):
        comment_end = (
            text.find("*/", position + 2) if text.startswith("/*", position) else -1
        )
        stripped, position = (
            (stripped, comment_end + 2)
            if comment_end >= 0
            else (stripped + text[position], position + 1)
        )
    code_lines = [
        line.partition("--")[0].partition("#")[0]
        for line in stripped.lower().splitlines()
    ]
    return [
        token
        for line in code_lines
        for token in line.translate(str.maketrans("();", "   ")).split()
    ]


SQL_FRAGMENTS = [
    "FROM ",
    " join",
    "select",
    "gold.É",
    *"-#/*(); ,'\n\r\x1c\x1f\x85\u00a0\u2028\u200b",
    "--",
    "/*",
    "*/",
]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SQL_FRAGMENTS), min_size=5, max_size=25).map("".join),
        min_size=40,
        max_size=40,
    )
)
def test_tokens_and_references_match_python_implementation(spark, texts):
    results = evaluate_column_function(
        spark,
        lambda text: F.struct(sql_text.tokens(text), sql_text.references(text)),
        texts,
    )
    for text, (tokens, references) in zip(texts, results, strict=True):
        assert tokens == tokenize_in_python(text)
        candidates = [
            token
            for previous, token in zip(tokens, tokens[1:], strict=False)
            if previous in ("from", "join")
        ]
        assert references == [token for token in candidates if token != "select"]
