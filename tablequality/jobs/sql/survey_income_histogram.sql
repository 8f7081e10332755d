-- Twenty equal-width bins of income between its minimum and maximum
-- (null and NaN ignored, the last bin closed, empty bins kept).
WITH v AS (SELECT income AS v FROM survey_responses WHERE income IS NOT NULL AND NOT isnan(income)),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v HAVING max(v) > min(v)),
b AS (SELECT range::INT AS bin FROM range(20)),
idx AS (
  SELECT v, lo, hi, (hi - lo) / 20 AS step,
    least(floor((v - lo) / (hi - lo) * 20)::INT, 19) AS raw FROM v, r
), fixed AS (
  SELECT CASE WHEN v < lo + raw * step THEN raw - 1 ELSE raw END AS d, v, lo, step FROM idx
), final AS (
  SELECT CASE WHEN d < 19 AND v >= lo + (d + 1) * step THEN d + 1 ELSE d END AS bin FROM fixed
)
SELECT b.bin, r.lo + b.bin * ((r.hi - r.lo) / 20) AS lower, r.lo + (b.bin + 1) * ((r.hi - r.lo) / 20) AS upper,
  count(final.bin)::BIGINT AS frequency
FROM r, b LEFT JOIN final ON final.bin = b.bin
GROUP BY b.bin, r.lo, r.hi ORDER BY b.bin
