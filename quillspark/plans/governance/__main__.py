"""Check the decision records under a folder of tables: ``python -m quillspark.plans.governance TABLES REPORT``.

The exit status is not zero when a record breaks a rule.
"""

import sys

from quillspark.plans.governance import enforce_decision_rules
from quillspark.session import build_session

enforce_decision_rules(build_session(), *sys.argv[1:3])
