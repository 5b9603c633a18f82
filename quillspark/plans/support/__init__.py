"""Support-ticket triage: what a ticket's first two hours tell about escalation and resolution time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quillspark.operators import evaluation as E
from quillspark.operators import models as ML
from quillspark.plans.churn import rank_by_correlation
from quillspark.session import new_work_path
from quillspark.sources.files import saved
from quillspark.sources.tables import read_table

TARGETS = ["will_escalate", "resolution_hours"]
ACTIVITY = [("notes_added", "sum", "notes_added"), ("reassignments", "sum", "reassigned"), ("actions", "count", "activity_at")]
CATEGORIES = ["category", "channel", "customer_tier"]
KEPT_FEATURES = 10
LEAST_PRECISION, MOST_HOURS_OFF = 0.40, 4.5
ROUNDS = 100
