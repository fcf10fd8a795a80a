"""Skill matching: whole words, case-insensitive, vocabulary order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobscope.functions.columns import missing_skills
from jobscope.functions.skills import (
    parse_skill_list,
    skill_list_literal,
    skills_in,
    term_pattern,
    with_skills,
)

DEFAULT_VOCABULARY = [
    "Python", "SQL", "Power BI", "Excel", "Tableau", "AWS", "Azure", "Java", "JavaScript",
    "React", "Docker", "Kubernetes", "Git", "Salesforce", "SAP", "Machine Learning",
    "Data Analysis", "Scrum", "Agile", "Jira", "Linux", "C#", ".NET", "Node.js", "TypeScript",
]


def tag(spark, texts, vocabulary=DEFAULT_VOCABULARY, boundary="word"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, description string")
    rows = with_skills(df, vocabulary, boundary=boundary).orderBy("i").collect()
    return [r["extracted_skills"] for r in rows]


def test_known_skills_are_found(spark):
    [found] = tag(spark, ["Shift reports are built in SQL, then charted with Python."])
    assert "Python" in found and "SQL" in found


def test_excellent_is_not_excel(spark):
    [found] = tag(spark, ["Your work excels, and the pay is excellent."])
    assert "Excel" not in found


def test_missing_description_gives_empty_list(spark):
    assert tag(spark, [None]) == [[]]


@pytest.mark.parametrize(
    "text, word, token",
    [
        ("sql, PYTHON, Sql", ["Python", "SQL"], ["Python", "SQL"]),
        ("JavaScript, MySQL, GitHub, sql_server", ["JavaScript"], ["JavaScript"]),
        ("T-SQL, Node.js, nodexjs", ["SQL", "Node.js"], ["SQL", "Node.js"]),
        ("Power-BI, Excelübung, SQL²", [], []),
        ("C# und .NET Entwickler", [], ["C#", ".NET"]),
        ("C#9, ASP.NET", ["C#", ".NET"], []),
        ("Power  BI and power bi", ["Power BI"], ["Power BI"]),
        ("Java; javascript", ["Java", "JavaScript"], ["Java", "JavaScript"]),
        ("Git_hub, Git.", ["Git"], ["Git"]),
    ],
)
def test_boundary_rules(spark, text, word, token):
    assert tag(spark, [text]) == [word]
    assert tag(spark, [text], boundary="token") == [token]


def test_decomposed_umlaut_is_not_a_word_character(spark):
    # A combining mark is neither letter nor number, so the term still ends
    # at a word edge, as with a regex word boundary on Unicode text.
    [found] = tag(spark, ["Excel\u0308 und SQLu\u0308"])
    assert found == ["Excel"]


def test_custom_vocabulary_single_letter_and_short_terms(spark):
    vocab = ["R", "Go", "Spark"]
    found = tag(spark, ["R and Go", "Google, React, PySpark", "r, go; SPARK!"], vocab)
    assert found == [["R", "Go"], [], ["R", "Go", "Spark"]]


def test_terms_keep_vocabulary_order_and_appear_once(spark):
    [found] = tag(spark, ["linux python linux SQL python"])
    assert found == ["Python", "SQL", "Linux"]


def test_pattern_rejects_unknown_boundary():
    with pytest.raises(ValueError):
        term_pattern("SQL", "fuzzy")


def test_empty_vocabulary(spark):
    assert tag(spark, ["python"], []) == [[]]


def test_skill_list_literal_round_trip(spark):
    df = spark.createDataFrame(
        [(["Python", "SQL"],), ([],), ([".NET", "C#", "Node.js", "Power BI"],)], "s array<string>"
    )
    out = df.select(skill_list_literal(F.col("s")).alias("t")).select(
        "t", parse_skill_list(F.col("t")).alias("back")
    )
    rows = out.collect()
    assert [r["t"] for r in rows] == ["['Python', 'SQL']", "[]", "['.NET', 'C#', 'Node.js', 'Power BI']"]
    assert [r["back"] for r in rows] == [["Python", "SQL"], [], [".NET", "C#", "Node.js", "Power BI"]]


@pytest.mark.parametrize(
    "market, company, missing",
    [
        (["Tableau", "R", "Go", "SAP"], ["SAP", "Go"], ["R", "Tableau"]),
        (["Go"], ["R", "Go"], []),
        (["SQL", ".NET", "Agile", "AWS", "SAP", "Salesforce"], [], [".NET", "AWS", "Agile", "SAP", "SQL", "Salesforce"]),
        (["Python"], None, ["Python"]),
    ],
)
def test_missing_skills(spark, market, company, missing):
    df = spark.createDataFrame([(market, company)], "m array<string>, c array<string>")
    [row] = df.select(missing_skills(F.col("m"), F.col("c")).alias("x")).collect()
    assert row["x"] == missing


def test_skills_in_needs_lowered_text(spark):
    df = spark.createDataFrame([("PYTHON",)], "t string")
    [row] = df.select(skills_in(F.lower("t"), ["Python"]).alias("s")).collect()
    assert row["s"] == ["Python"]


def test_thousands_of_terms(spark):
    from jobscope.operators.clean import clean_postings
    from jobscope.operators.quality import snapshot_quality
    from jobscope.schemas import RAW_POSTING_SCHEMA

    vocab = [f"tool{i}" for i in range(3000)]
    text = "Tool7 and tool2999, not tool3000 or mytool8"
    rows = [(1, 1, "Dev", "Acme", "Berlin", None, None, "0", None, None, text)]
    raw = spark.createDataFrame(rows, RAW_POSTING_SCHEMA)
    assert clean_postings(raw, vocab).first()["extracted_skills"] == ["tool7", "tool2999"]
    assert snapshot_quality(raw, vocab).count() == 1


def test_a_market_of_thousands_of_skills(spark):
    from jobscope.operators.gap import skill_gap

    companies = spark.createDataFrame([(1, "Acme"), (2, "Bolt")], "company_id long, company_name string")
    jobs = spark.createDataFrame([(1, 1), (2, 2)], "job_id long, company_id long")
    skills = [(1, f"tool{i}") for i in range(3000)] + [(2, "tool5")]
    pairs = spark.createDataFrame(skills, "job_id long, skill_name string")
    gaps = {r["company_name"]: len(r["missing_skills"]) for r in skill_gap(companies, jobs, pairs).collect()}
    assert gaps == {"Acme": 0, "Bolt": 2999}


def _python_word_match(term: str, text: str | None) -> bool:
    import re

    if text is None:
        return False
    return re.search(rf"\b{re.escape(term.lower())}\b", text.lower()) is not None


def test_matcher_equals_python_word_boundaries_on_random_text(spark):
    import random

    rng = random.Random(7)
    pieces = ["sql", "SQL", "c#", "C#", ".net", ".NET", "node.js", "power bi", "excel", "java",
              "javascript", "git", "x", "9", "_", " ", "-", ".", "#", "ü", "ü", "²", "ß",
              "é", "\n", "asp", "my", "t-", "/"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    vocab = ["SQL", "C#", ".NET", "Node.js", "Power BI", "Excel", "Java", "JavaScript", "Git"]
    got = tag(spark, texts, vocab)
    want = [[t for t in vocab if _python_word_match(t, text)] for text in texts]
    assert got == want
