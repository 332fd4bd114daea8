"""The industry repair as a job that changes a store.

Suspect links are moved to the industry read again from each job's latest
captured page; labels that did not exist are appended; suspects without a
usable page keep their link and get a reject row.  All of this is one commit.
It rewrites the industry partition of the links alone: the job table, existing
labels and the links of other dimensions keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.operators import repair as R
from postingflow.plans import ingest as I
from postingflow.plans.changes import ChangeStore


def repair_store(store: ChangeStore, stored_job: DataFrame, detail_pages: DataFrame, batch: str,
                 industry_id: int = 1, dl_position: int = 3) -> DataFrame | None:
    """Repair the links filed under an industry; what became of each suspect, or None if the batch was committed before.

    ``store`` is one of ``plans.ingest.open_store``.
    """
    if batch in store.batches:
        return None
    links, labels = store.read("job_link"), store.read("dimension_label")
    last = store.read("last_label_id").where("dimension = 'industry'").agg(F.max("last_id")).first()[0] or 0
    plan = R.repair_plan(stored_job, links, labels, detail_pages, industry_id, dl_position, last).checkpoint()
    moved, new_labels, rejects = R.apply_repair(plan, links, labels)
    store.commit(
        batch, {"dimension_label": new_labels, "last_label_id": I.last_label_ids(new_labels), "rejects": rejects},
        rewritten={"job_link": moved},
    )
    return plan
