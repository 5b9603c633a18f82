"""Index of the SQL statements stored beside the plans, keyed by job name."""

from __future__ import annotations

import glob
import importlib
import os

DOMAINS = ["commerce", "credit", "lifetime", "experiments", "judging", "fraud", "fleet", "governance", "monitoring", "churn", "feeds", "rollout", "thermal"]


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for domain in DOMAINS:
        module = importlib.import_module(f"quillspark.plans.{domain}")
        folder = os.path.dirname(module.__file__)
        for path in sorted(glob.glob(os.path.join(folder, "*.sql"))):
            with open(path, encoding="utf-8") as fh:
                out[os.path.basename(path)[:-4]] = fh.read()
    return out
