"""Typed tables filled from a folder where files keep arriving."""

from __future__ import annotations

import os
import tempfile

from lodestar.plans.waiting_files import load_waiting_files
from lodestar.versions import read_latest


def _deliver(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(["CampaignID,Name,LaunchDate,Budget,Channel,Status", *lines]) + "\n")


def test_each_file_is_loaded_once(spark):
    """Made-up campaign files: repeated lines, junk, unreadable values, names with blanks and plus signs."""
    root = tempfile.mkdtemp(prefix="waiting-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "typed")
    campaigns = os.path.join(landing, "campaign_rows")
    _deliver(campaigns, "2025/a.csv", ['SAV1,One,31/2/2025,"1,000.50",sms,Active'] * 2 + ["SAV2,Two,nan,???,sms,Active"])
    _deliver(campaigns, "empty.csv", [])
    run = lambda: {r.src_file: tuple(r)[2:] for r in load_waiting_files(spark, landing, out).collect()}
    assert run() == {"2025/a.csv": (True, 3, 2), "empty.csv": (True, 0, 0)}
    _deliver(campaigns, "b + c%.csv", ["SAV3,Three,1/2/2025,a lot,,Active"])
    assert run() == {"2025/a.csv": (False, 3, 2), "empty.csv": (True, 0, 0), "b + c%.csv": (True, 1, 1)}
    assert run()["b + c%.csv"] == (False, 1, 1)
    rows = sorted((r.CampaignID, str(r.LaunchDate), str(r.Budget)) for r in read_latest(spark, os.path.join(out, "campaign_rows")).collect())
    assert rows == [("SAV1", "None", "1000.50")] * 2 + [("SAV2", "None", "None"), ("SAV3", "2025-02-01", "None")]
