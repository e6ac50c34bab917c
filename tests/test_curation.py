import os

import pytest

from molforge.plans import curation_jobs as cj
from molforge.plans import reference_sql as R

from compare import assert_same_rows, duck

CASES = {
    "activity_targets": cj.activity_targets,
    "target_classes": cj.target_classes,
    "parent_structures": cj.parent_structures,
    "quality_filtered_activities": cj.quality_filtered_activities,
    "joined_measurements": cj.joined_measurements,
    "family_measurements": cj.family_measurements,
    "best_measurements": cj.best_measurements,
    "labelled_pairs": cj.labelled_pairs,
    "target_activity_thresholds": cj.target_activity_thresholds,
    "targets_with_actives": cj.targets_with_actives,
    "targets_with_inactives": cj.targets_with_inactives,
    "targets_with_documents": cj.targets_with_documents,
    "target_evidence_summary": cj.target_evidence_summary,
    "target_label_conflicts": cj.target_label_conflicts,
    "explain_missing_targets": cj.explain_missing_targets,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    loc = os.path.join(data_dir, scale)
    assert_same_rows(CASES[name](spark, loc), duck(loc, R.CURATION_SQL[name]))
