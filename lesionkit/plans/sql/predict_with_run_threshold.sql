-- View-averaged predictions at the threshold each run stored at its best epoch.
WITH st AS (EARLY_STOPPING),
h AS (SELECT DISTINCT run_id, epoch, threshold FROM run_history),
t AS (SELECT st.run_id, h.threshold FROM st JOIN h ON h.run_id = st.run_id AND h.epoch = st.best_epoch),
va AS (VIEW_AVERAGE)
SELECT va.run_id, va.photo_id, va.true_label, va.score, t.threshold, CAST(va.score >= t.threshold AS INTEGER) AS pred
FROM va JOIN t USING (run_id)
