"""Per-company briefing prompts and their batch generation.

Prompts are built for every eligible company in one projection over the
gap table.  Generation calls a function of the caller's (a hosted model, say)
from a set number of tasks and stores every answer with the lists it rests on, so
a company whose lists have not changed is never asked about twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import missing_skills
from jobscope.functions.skills import skills_in
from jobscope.operators.gap import company_skill_sets, market_column
from jobscope.sources.snapshots import read_or_none

PROMPT_TEMPLATE = (
    "You are preparing a short hiring briefing for an executive. "
    "Use only the skill lists below; do not add skills that are not listed. "
    "Write about 180 words in four sections: "
    "1. Hiring focus: what the company's postings emphasise. "
    "2. Market comparison: how its skills compare with the skills the market asks for. "
    "3. Recommendation: which missing skills to build or hire first. "
    "4. Strategic risk: what the gap could cost if it stays open.\n\n"
    "Company: %s\n"
    "Company skills: %s\n"
    "Market skills: %s\n"
    "Missing skills: %s"
)

EMPTY_COMPANY = "None detected"
EMPTY_MARKET = "None available"
EMPTY_MISSING = "None — full coverage"


def _listing(arr, empty: str):
    return F.when(F.size(arr) == 0, F.lit(empty)).otherwise(F.array_join(arr, ", "))


def briefing_prompts(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """One prompt per eligible company from its, the market's and the missing skills."""
    market = market_column(job_skills)
    sets = company_skill_sets(companies, jobs, job_skills)
    texts = sets.select(
        "company_name",
        _listing(F.col("company_skills"), EMPTY_COMPANY).alias("company_text"),
        _listing(market, EMPTY_MARKET).alias("market_text"),
        _listing(missing_skills(market, F.col("company_skills")), EMPTY_MISSING).alias(
            "missing_text"
        ),
    )
    return texts.withColumn(
        "prompt",
        F.format_string(
            PROMPT_TEMPLATE, "company_name", "company_text", "market_text", "missing_text"
        ),
    )


INPUTS = ("company_name", "company_text", "market_text", "missing_text")
"""What a briefing depends on; it is kept while these stay the same, whatever the prompt's wording."""

ANSWERS_SCHEMA = (
    "company_name string, company_text string, market_text string, missing_text string, "
    "briefing string, error string, asked_at timestamp"
)

SECTIONS = ("Hiring Focus", "Market Comparison", "Recommendation", "Strategic Risk")

TASKS = 8
"""Calls made at the same time, unless the caller sets another number."""


def offline_briefing(prompt: str) -> str:
    """A briefing put together from the prompt's own lists, for use without a text model."""
    found = re.search(r"(?s)\nCompany: (.*)\nCompany skills: (.*)\nMarket skills: (.*)\nMissing skills: (.*)$", prompt)
    if not found:
        raise ValueError("the prompt holds no skill lists")
    company, own, market, missing = found.groups()
    first = ", ".join(missing.split(", ")[:3])
    if missing == EMPTY_MISSING:
        gap = "No skill on the market list is absent from its postings."
        step = "Keep the present range of skills and review the postings whenever the market list changes."
        risk = "The main danger is standing still: a profile that matches the market today can fall behind without notice."
    else:
        gap = f"The market list also names skills that none of its postings mention, among them {first}."
        step = (
            f"Start with {first}. Decide for each whether present staff can learn it or a new position should ask for it, "
            "and name it in the next postings so that suitable people can find them."
        )
        risk = "If the gap stays open, competitors that already ask for these skills will reach the same candidates first."
    parts = (
        f"{company} asks for {own} in its job postings. These are the skills its teams rely on, and new staff are expected to bring them along.",
        f"{gap} The comparison rests on stored postings only, so work done without a posting does not show here.",
        step,
        f"{risk} Projects then depend on outside help or start late, and knowledge stays with a few people. "
        "Postings describe intentions and not results, so check these points with the team leads before money is committed.",
    )
    return "\n\n".join(f"{title}\n{text}" for title, text in zip(SECTIONS, parts, strict=True))


def _answer(generate: Callable[[str], str | None], prompt: str) -> tuple[str | None, str | None]:
    """The briefing or what went wrong; no failure reaches the other companies."""
    try:
        text = str(generate(prompt) or "").strip()
        text.encode()
        return (text, None) if text else (None, "the model gave no text")
    except Exception as problem:
        return None, f"{type(problem).__name__}: {problem}".encode(errors="replace").decode()


def _ask(generate: Callable[[str], str | None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = [_answer(generate, prompt) for prompt in batch.pop("prompt")]
            yield batch.assign(
                briefing=[text for text, _ in answers], error=[problem for _, problem in answers], asked_at=pd.Timestamp.now("UTC")
            )

    return run


def generate_briefings(
    prompts: DataFrame, path: str, generate: Callable[[str], str | None] = offline_briefing, tasks: int = TASKS
) -> DataFrame:
    """A briefing for every row of ``briefing_prompts``, kept in the table at ``path``.

    ``generate`` turns a prompt into text; it is called from ``tasks`` tasks at a
    time, for companies only whose ``INPUTS`` have no stored briefing yet.  A call
    that fails or gives no text is stored with its error and made again in the next
    run.  Returns ``(company_name, briefing, error)``.

    Answers are written before anything reads them, since a model does not repeat
    itself.  A task that is lost is asked again as a whole.
    """
    spark = prompts.sparkSession
    stored = read_or_none(spark, path, ANSWERS_SCHEMA)
    todo = prompts
    if stored is not None:
        todo = prompts.join(stored.where(F.col("briefing").isNotNull()), list(INPUTS), "left_anti")
    fresh = todo.select(*INPUTS, "prompt").repartition(tasks).mapInPandas(_ask(generate), ANSWERS_SCHEMA)
    fresh.write.mode("append").parquet(path)
    has_text = F.col("briefing").isNotNull()
    answers = spark.read.schema(ANSWERS_SCHEMA).parquet(path).groupBy(*INPUTS).agg(
        F.max(F.struct(has_text.alias("has_text"), "asked_at", "briefing", "error")).alias("last")
    )
    return prompts.join(answers, list(INPUTS)).select("company_name", "last.briefing", "last.error")


def check_briefings(briefings: DataFrame, prompts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """How each briefing keeps to its prompt, one row per company that has one.

    ``in_order``: the four sections are there, in order.  ``n_words``: its length.
    ``foreign_skills`` and ``foreign_figures``: vocabulary terms and numbers that the
    prompt does not hold.
    """
    heading = "(?is)" + ".*".join(SECTIONS)
    both = briefings.where(F.col("briefing").isNotNull()).join(prompts.select("company_name", "prompt"), "company_name")
    both = both.withColumns({"said": F.lower("briefing"), "given": F.lower("prompt")})

    def figures(text: str) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\d+(?:[.,]\d+)*"), F.lit(0))

    return both.select(
        "company_name",
        F.regexp_like("briefing", F.lit(heading)).alias("in_order"),
        F.size(F.regexp_extract_all("briefing", F.lit(r"\S+"), F.lit(0))).alias("n_words"),
        F.array_except(skills_in(F.col("said"), vocabulary, "token"), skills_in(F.col("given"), vocabulary, "token")).alias("foreign_skills"),
        F.array_except(figures("briefing"), figures("prompt")).alias("foreign_figures"),
    )
