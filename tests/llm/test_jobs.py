"""The jobs on the tables with odd rows, and on held-out documents."""

import os

import pytest
from pyspark.sql import functions as F

from stationpulse.llm import jobs

JOBS = [jobs.languages, jobs.document_quality, jobs.license_notices, jobs.language_model_scores, jobs.near_duplicate_groups,
        jobs.source_mix, jobs.documents_without_repeated_passages]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_each_document_has_its_row(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    ids = lambda table: sorted(r[0] if r[0] is not None else -1 for r in table.select("doc_id").collect())
    assert ids(job(spark, folder)) == ids(jobs.documents(spark, folder))


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.languages(spark, folder).join(jobs.documents(spark, folder).select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
