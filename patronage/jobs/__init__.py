"""The jobs that turn sources into per-country exports, and the entry point that runs them."""

from patronage.jobs.attempt import Attempt, JobResult, Stopped
from patronage.jobs.export_jobs import CUSTOMER_JOB, GROUPS_JOB, RFM_JOB, ExportJob
from patronage.jobs.runner import MODES, RunReport, run

__all__ = [
    "CUSTOMER_JOB",
    "GROUPS_JOB",
    "MODES",
    "RFM_JOB",
    "Attempt",
    "ExportJob",
    "JobResult",
    "RunReport",
    "Stopped",
    "run",
]
