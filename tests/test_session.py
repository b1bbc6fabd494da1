"""A session without any setting can run jobs that write intermediate tables."""

from __future__ import annotations

import subprocess
import sys

PROGRAM = """
import sys
from tillpoint.session import build_session
from tillpoint.plans import reports
print(len(reports.abc_analysis(build_session("local[2]"), sys.argv[1]).collect()) > 0)
"""


def test_reports_run_without_a_checkpoint_folder(tiny):
    done = subprocess.run([sys.executable, "-c", PROGRAM, tiny], capture_output=True, text=True, timeout=300, check=True)
    assert done.stdout.split()[-1] == "True"
