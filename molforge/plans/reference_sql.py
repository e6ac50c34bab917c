"""Plain SQL statements of what the curation jobs compute, over tables registered under
their own names. The tests run them in DuckDB and compare with the Spark jobs."""

ACTIVITY_TARGETS_SQL = """
SELECT a.activity_id, a.molregno, a.doc_id, a.standard_value, a.standard_units, a.standard_type,
       a.standard_relation, a.data_validity_comment, a.potential_duplicate, s.confidence_score,
       t.tid, t.public_id AS target_public_id, t.target_type
FROM activities a JOIN assays s ON a.assay_id = s.assay_id JOIN target_dictionary t ON s.tid = t.tid
"""

TARGET_CLASSES_SQL = """
SELECT t.tid, t.public_id AS target_public_id, t.target_type, tc.component_id, cc.protein_class_id,
       pc.protein_class_desc
FROM target_dictionary t JOIN target_components tc ON t.tid = tc.tid
JOIN component_class cc ON tc.component_id = cc.component_id
JOIN protein_classification pc ON cc.protein_class_id = pc.protein_class_id
"""

PARENT_STRUCTURES_SQL = """
SELECT m.molregno, h.parent_molregno, s.canonical_smiles
FROM molecule_dictionary m JOIN molecule_hierarchy h ON m.molregno = h.molregno
JOIN compound_structures s ON h.parent_molregno = s.molregno
"""

QUALITY_FILTERED_SQL = f"""
SELECT * FROM ({ACTIVITY_TARGETS_SQL}) q
WHERE standard_units = 'nM' AND standard_type IN ('EC50','IC50','Ki','Kd','XC50','AC50','Potency')
  AND data_validity_comment IS NULL AND standard_relation IN ('=','<') AND potential_duplicate = 0
  AND confidence_score >= 8 AND target_type = 'SINGLE PROTEIN'
"""

JOINED_MEASUREMENTS_SQL = f"""
SELECT q.doc_id, q.standard_value, p.parent_molregno AS molregno, p.canonical_smiles, q.tid,
       q.target_public_id, c.protein_class_desc
FROM ({QUALITY_FILTERED_SQL}) q JOIN ({TARGET_CLASSES_SQL}) c ON q.tid = c.tid
JOIN ({PARENT_STRUCTURES_SQL}) p ON q.molregno = p.molregno
"""

FAMILY_MEASUREMENTS_SQL = f"""
SELECT 'kinase' AS family, * FROM ({JOINED_MEASUREMENTS_SQL}) j
WHERE translate(protein_class_desc, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%enzyme  kinase  protein kinase%'
UNION ALL
SELECT 'gpcr' AS family, * FROM ({JOINED_MEASUREMENTS_SQL}) j
WHERE translate(protein_class_desc, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%membrane receptor  7tm%'
"""

BEST_MEASUREMENTS_SQL = f"""
SELECT doc_id, standard_value, molregno, canonical_smiles, tid, target_public_id, protein_class_desc
FROM (SELECT *, row_number() OVER (PARTITION BY molregno, tid ORDER BY standard_value ASC NULLS LAST,
        doc_id ASC NULLS LAST, protein_class_desc ASC NULLS LAST) AS rn
      FROM ({JOINED_MEASUREMENTS_SQL}) j) b
WHERE rn = 1
"""

THRESHOLD_SQL = """CASE
  WHEN contains(protein_class_desc, 'enzyme  kinase  protein kinase') THEN 30.0
  WHEN contains(protein_class_desc, 'transcription factor  nuclear receptor') THEN 100.0
  WHEN contains(protein_class_desc, 'membrane receptor  7tm') THEN 100.0
  WHEN contains(protein_class_desc, 'ion channel') THEN 10000.0
  ELSE 1000.0 END"""

LABELLED_PAIRS_SQL = f"""
SELECT *, CAST(CASE WHEN standard_value IS NOT NULL AND standard_value <= {THRESHOLD_SQL}
                    THEN 1 ELSE 0 END AS INTEGER) AS active
FROM ({BEST_MEASUREMENTS_SQL}) b
"""

TARGET_ACTIVITY_THRESHOLDS_SQL = f"""
SELECT tid, target_public_id, protein_class_desc, {THRESHOLD_SQL} AS threshold_nm,
       CAST(count(*) OVER (PARTITION BY tid) AS INTEGER) AS n_paths
FROM (SELECT DISTINCT tid, target_public_id, protein_class_desc FROM ({TARGET_CLASSES_SQL}) c
      WHERE target_type = 'SINGLE PROTEIN') d
"""

TARGETS_WITH_ACTIVES_SQL = f"""
SELECT target_public_id, count(*) FILTER (WHERE active = 1) AS actives
FROM ({LABELLED_PAIRS_SQL}) l GROUP BY target_public_id HAVING count(*) FILTER (WHERE active = 1) >= 100
"""

TARGETS_WITH_INACTIVES_SQL = f"""
SELECT target_public_id, count(*) FILTER (WHERE active = 0) AS inactives
FROM ({LABELLED_PAIRS_SQL}) l GROUP BY target_public_id HAVING count(*) FILTER (WHERE active = 0) >= 100
"""

TARGETS_WITH_DOCUMENTS_SQL = f"""
SELECT target_public_id, count(DISTINCT doc_id) AS documents
FROM ({LABELLED_PAIRS_SQL}) l GROUP BY target_public_id HAVING count(DISTINCT doc_id) >= 2
"""

TARGET_EVIDENCE_SUMMARY_SQL = f"""
SELECT target_public_id, count(*) FILTER (WHERE active = 1) AS actives,
       count(*) FILTER (WHERE active = 0) AS inactives, count(DISTINCT doc_id) AS documents
FROM ({LABELLED_PAIRS_SQL}) l GROUP BY target_public_id
HAVING count(*) FILTER (WHERE active = 1) >= 100 AND count(*) FILTER (WHERE active = 0) >= 100
   AND count(DISTINCT doc_id) >= 2
"""

TARGET_LABEL_CONFLICTS_SQL = f"""
WITH pairs AS (SELECT *, {THRESHOLD_SQL} AS threshold FROM ({LABELLED_PAIRS_SQL}) l),
measured AS (
  SELECT DISTINCT p.parent_molregno AS molregno, q.tid, q.activity_id, q.standard_value
  FROM ({QUALITY_FILTERED_SQL}) q JOIN ({PARENT_STRUCTURES_SQL}) p ON q.molregno = p.molregno
  WHERE q.standard_value IS NOT NULL
), judged AS (
  SELECT p.target_public_id, p.molregno, p.tid, any_value(p.active) AS active, any_value(p.threshold) AS threshold, count(m.activity_id) AS n,
         count(*) FILTER (WHERE m.standard_value <= p.threshold) AS below, count(*) FILTER (WHERE m.standard_value > p.threshold) AS above,
         median(m.standard_value) AS middle
  FROM pairs p LEFT JOIN measured m ON p.molregno = m.molregno AND p.tid = m.tid
  GROUP BY p.target_public_id, p.molregno, p.tid
)
SELECT target_public_id, count(*) AS pairs, count(*) FILTER (WHERE n >= 2) AS remeasured,
       count(*) FILTER (WHERE below > 0 AND above > 0) AS conflicting,
       count(*) FILTER (WHERE active = 1 AND middle > threshold) AS median_inactive
FROM judged GROUP BY target_public_id
"""

EXPLAIN_MISSING_TARGETS_SQL = f"""
WITH counts AS (
  SELECT t.public_id AS target_public_id,
    (SELECT count(DISTINCT activity_id) FROM ({ACTIVITY_TARGETS_SQL}) a WHERE a.target_public_id = t.public_id) AS activities,
    (SELECT count(DISTINCT activity_id) FROM ({QUALITY_FILTERED_SQL}) q WHERE q.target_public_id = t.public_id) AS good_activities,
    (SELECT count(*) FROM ({LABELLED_PAIRS_SQL}) l WHERE l.target_public_id = t.public_id AND active = 1) AS actives,
    (SELECT count(*) FROM ({LABELLED_PAIRS_SQL}) l WHERE l.target_public_id = t.public_id AND active = 0) AS inactives,
    (SELECT count(DISTINCT doc_id) FROM ({LABELLED_PAIRS_SQL}) l WHERE l.target_public_id = t.public_id) AS documents
  FROM (SELECT DISTINCT public_id FROM target_dictionary) t
)
SELECT *, CASE
  WHEN target_public_id IN (SELECT target_public_id FROM ({TARGET_EVIDENCE_SUMMARY_SQL}) e) THEN NULL
  WHEN target_public_id NOT IN (SELECT public_id FROM target_dictionary WHERE target_type = 'SINGLE PROTEIN') THEN 'not_single_protein'
  WHEN target_public_id NOT IN (SELECT target_public_id FROM ({TARGET_CLASSES_SQL}) c) THEN 'no_class'
  WHEN activities = 0 THEN 'no_activities' WHEN good_activities = 0 THEN 'no_good_activities'
  WHEN actives + inactives = 0 THEN 'no_pairs' WHEN actives < 100 THEN 'few_actives'
  WHEN inactives < 100 THEN 'few_inactives' ELSE 'few_documents' END AS reason
FROM counts
"""

CURATION_SQL = {
    "activity_targets": ACTIVITY_TARGETS_SQL,
    "target_classes": TARGET_CLASSES_SQL,
    "parent_structures": PARENT_STRUCTURES_SQL,
    "quality_filtered_activities": QUALITY_FILTERED_SQL,
    "joined_measurements": JOINED_MEASUREMENTS_SQL,
    "family_measurements": FAMILY_MEASUREMENTS_SQL,
    "best_measurements": BEST_MEASUREMENTS_SQL,
    "labelled_pairs": LABELLED_PAIRS_SQL,
    "target_activity_thresholds": TARGET_ACTIVITY_THRESHOLDS_SQL,
    "targets_with_actives": TARGETS_WITH_ACTIVES_SQL,
    "targets_with_inactives": TARGETS_WITH_INACTIVES_SQL,
    "targets_with_documents": TARGETS_WITH_DOCUMENTS_SQL,
    "target_evidence_summary": TARGET_EVIDENCE_SUMMARY_SQL,
    "target_label_conflicts": TARGET_LABEL_CONFLICTS_SQL,
    "explain_missing_targets": EXPLAIN_MISSING_TARGETS_SQL,
}

ELIGIBLE_LABELLED_PAIRS_SQL = f"""
SELECT l.doc_id, l.standard_value, l.molregno, l.canonical_smiles, l.tid, l.target_public_id,
       l.protein_class_desc, l.active
FROM ({LABELLED_PAIRS_SQL}) l
WHERE l.target_public_id IN (SELECT target_public_id FROM ({TARGET_EVIDENCE_SUMMARY_SQL}) e)
"""

TASK_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CAST(target_public_id AS BLOB)) - 1 AS INTEGER) AS task_idx,
       target_public_id
FROM ({TARGET_EVIDENCE_SUMMARY_SQL}) e
"""

DISTINCT_STRUCTURES_SQL = f"""
SELECT DISTINCT molregno, canonical_smiles FROM ({ELIGIBLE_LABELLED_PAIRS_SQL}) p
"""

TRAINING_SQL = {
    "eligible_labelled_pairs": ELIGIBLE_LABELLED_PAIRS_SQL,
    "task_index": TASK_INDEX_SQL,
    "distinct_structures": DISTINCT_STRUCTURES_SQL,
}

RELEASE_TARGET_LISTS_SQL = """
WITH lists AS (
  SELECT CAST(release AS INTEGER) AS release, CAST(body AS JSON) AS j FROM release_files WHERE kind = 'targets'
), cells AS (
  SELECT release, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM lists
), ids AS (
  SELECT release, CAST(i AS INTEGER) AS task_idx, json_extract_string(j, '$[' || i || ']') AS target_public_id
  FROM cells
)
SELECT release, task_idx, target_public_id,
       EXISTS (SELECT 1 FROM target_dictionary t WHERE t.public_id = ids.target_public_id) AS known
FROM ids
"""

RELEASE_TARGET_CHANGES_SQL = f"""
WITH ids AS (SELECT DISTINCT release, target_public_id FROM ({RELEASE_TARGET_LISTS_SQL}) l),
rel AS (SELECT release, lag(release) OVER (ORDER BY release) AS prev FROM (SELECT DISTINCT release FROM ids) r)
SELECT r.release, c.target_public_id, 'added' AS change
FROM rel r JOIN ids c ON c.release = r.release
WHERE r.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.release = r.prev AND p.target_public_id = c.target_public_id)
UNION ALL
SELECT r.release, p.target_public_id, 'removed' AS change
FROM rel r JOIN ids p ON p.release = r.prev
WHERE NOT EXISTS (SELECT 1 FROM ids c WHERE c.release = r.release AND c.target_public_id = p.target_public_id)
"""

RELEASE_SQL = {
    "release_target_lists": RELEASE_TARGET_LISTS_SQL,
    "release_target_changes": RELEASE_TARGET_CHANGES_SQL,
}
