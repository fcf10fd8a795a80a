"""The job that combines several collections and reports what that gains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobscope.operators.combine import combine_postings, source_coverage, source_postings
from jobscope.plans.outputs import write_outputs
from jobscope.session import materialise


@dataclass
class CombinedSources:
    jobs: DataFrame
    coverage: DataFrame


def combine_sources(sources: dict[str, DataFrame], vocabulary: Sequence[str], workdir: str) -> CombinedSources:
    """Write the combined ``jobs`` and the ``coverage`` report under the new folder ``workdir``.

    ``sources`` maps a name to its raw postings.  Postings are tagged once and
    written without descriptions, since both outputs read them.
    """
    postings = materialise(source_postings(sources, vocabulary))
    return CombinedSources(**write_outputs({"jobs": combine_postings(postings), "coverage": source_coverage(postings)}, workdir))
