-- Reproducible k-means on z-scored RFM: quantile starts, ten rounds, ties to the smaller cluster.
WITH p AS (SELECT CustomerId, CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS t, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM payments),
snap AS (SELECT max(t) + INTERVAL 1 DAY AS s FROM p),
r AS (SELECT CustomerId,
             CAST(floor(date_diff('microsecond', max(t), (SELECT s FROM snap)) / 86400000000.0) AS BIGINT) AS recency,
             CAST(count(a) AS BIGINT) AS frequency, CAST(coalesce(sum(a), 0) AS DOUBLE) AS monetary
      FROM p WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
k AS (SELECT * FROM r WHERE recency IS NOT NULL),
st AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
              avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM k),
z AS (SELECT CustomerId, (recency - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS rz,
             (frequency - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS fz,
             (monetary - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS mz FROM k, st),
c0 AS (SELECT quantile_cont(rz, 0.16666666666666666) AS r0, quantile_cont(fz, 0.8333333333333334) AS f0, quantile_cont(mz, 0.8333333333333334) AS m0, quantile_cont(rz, 0.5) AS r1, quantile_cont(fz, 0.5) AS f1, quantile_cont(mz, 0.5) AS m1, quantile_cont(rz, 0.8333333333333334) AS r2, quantile_cont(fz, 0.16666666666666663) AS f2, quantile_cont(mz, 0.16666666666666663) AS m2 FROM z),
a1 AS (SELECT z.*, CASE WHEN (pow(z.rz - c0.r2, 2) + pow(z.fz - c0.f2, 2) + pow(z.mz - c0.m2, 2)) < least((pow(z.rz - c0.r0, 2) + pow(z.fz - c0.f0, 2) + pow(z.mz - c0.m0, 2)), (pow(z.rz - c0.r1, 2) + pow(z.fz - c0.f1, 2) + pow(z.mz - c0.m1, 2))) THEN 2 WHEN (pow(z.rz - c0.r1, 2) + pow(z.fz - c0.f1, 2) + pow(z.mz - c0.m1, 2)) < (pow(z.rz - c0.r0, 2) + pow(z.fz - c0.f0, 2) + pow(z.mz - c0.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c0),
c1 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c0.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c0.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c0.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c0.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c0.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c0.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c0.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c0.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c0.m2)) AS m2 FROM a1, c0),
a2 AS (SELECT z.*, CASE WHEN (pow(z.rz - c1.r2, 2) + pow(z.fz - c1.f2, 2) + pow(z.mz - c1.m2, 2)) < least((pow(z.rz - c1.r0, 2) + pow(z.fz - c1.f0, 2) + pow(z.mz - c1.m0, 2)), (pow(z.rz - c1.r1, 2) + pow(z.fz - c1.f1, 2) + pow(z.mz - c1.m1, 2))) THEN 2 WHEN (pow(z.rz - c1.r1, 2) + pow(z.fz - c1.f1, 2) + pow(z.mz - c1.m1, 2)) < (pow(z.rz - c1.r0, 2) + pow(z.fz - c1.f0, 2) + pow(z.mz - c1.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c1),
c2 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c1.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c1.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c1.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c1.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c1.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c1.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c1.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c1.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c1.m2)) AS m2 FROM a2, c1),
a3 AS (SELECT z.*, CASE WHEN (pow(z.rz - c2.r2, 2) + pow(z.fz - c2.f2, 2) + pow(z.mz - c2.m2, 2)) < least((pow(z.rz - c2.r0, 2) + pow(z.fz - c2.f0, 2) + pow(z.mz - c2.m0, 2)), (pow(z.rz - c2.r1, 2) + pow(z.fz - c2.f1, 2) + pow(z.mz - c2.m1, 2))) THEN 2 WHEN (pow(z.rz - c2.r1, 2) + pow(z.fz - c2.f1, 2) + pow(z.mz - c2.m1, 2)) < (pow(z.rz - c2.r0, 2) + pow(z.fz - c2.f0, 2) + pow(z.mz - c2.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c2),
c3 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c2.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c2.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c2.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c2.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c2.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c2.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c2.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c2.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c2.m2)) AS m2 FROM a3, c2),
a4 AS (SELECT z.*, CASE WHEN (pow(z.rz - c3.r2, 2) + pow(z.fz - c3.f2, 2) + pow(z.mz - c3.m2, 2)) < least((pow(z.rz - c3.r0, 2) + pow(z.fz - c3.f0, 2) + pow(z.mz - c3.m0, 2)), (pow(z.rz - c3.r1, 2) + pow(z.fz - c3.f1, 2) + pow(z.mz - c3.m1, 2))) THEN 2 WHEN (pow(z.rz - c3.r1, 2) + pow(z.fz - c3.f1, 2) + pow(z.mz - c3.m1, 2)) < (pow(z.rz - c3.r0, 2) + pow(z.fz - c3.f0, 2) + pow(z.mz - c3.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c3),
c4 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c3.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c3.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c3.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c3.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c3.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c3.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c3.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c3.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c3.m2)) AS m2 FROM a4, c3),
a5 AS (SELECT z.*, CASE WHEN (pow(z.rz - c4.r2, 2) + pow(z.fz - c4.f2, 2) + pow(z.mz - c4.m2, 2)) < least((pow(z.rz - c4.r0, 2) + pow(z.fz - c4.f0, 2) + pow(z.mz - c4.m0, 2)), (pow(z.rz - c4.r1, 2) + pow(z.fz - c4.f1, 2) + pow(z.mz - c4.m1, 2))) THEN 2 WHEN (pow(z.rz - c4.r1, 2) + pow(z.fz - c4.f1, 2) + pow(z.mz - c4.m1, 2)) < (pow(z.rz - c4.r0, 2) + pow(z.fz - c4.f0, 2) + pow(z.mz - c4.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c4),
c5 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c4.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c4.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c4.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c4.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c4.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c4.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c4.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c4.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c4.m2)) AS m2 FROM a5, c4),
a6 AS (SELECT z.*, CASE WHEN (pow(z.rz - c5.r2, 2) + pow(z.fz - c5.f2, 2) + pow(z.mz - c5.m2, 2)) < least((pow(z.rz - c5.r0, 2) + pow(z.fz - c5.f0, 2) + pow(z.mz - c5.m0, 2)), (pow(z.rz - c5.r1, 2) + pow(z.fz - c5.f1, 2) + pow(z.mz - c5.m1, 2))) THEN 2 WHEN (pow(z.rz - c5.r1, 2) + pow(z.fz - c5.f1, 2) + pow(z.mz - c5.m1, 2)) < (pow(z.rz - c5.r0, 2) + pow(z.fz - c5.f0, 2) + pow(z.mz - c5.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c5),
c6 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c5.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c5.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c5.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c5.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c5.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c5.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c5.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c5.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c5.m2)) AS m2 FROM a6, c5),
a7 AS (SELECT z.*, CASE WHEN (pow(z.rz - c6.r2, 2) + pow(z.fz - c6.f2, 2) + pow(z.mz - c6.m2, 2)) < least((pow(z.rz - c6.r0, 2) + pow(z.fz - c6.f0, 2) + pow(z.mz - c6.m0, 2)), (pow(z.rz - c6.r1, 2) + pow(z.fz - c6.f1, 2) + pow(z.mz - c6.m1, 2))) THEN 2 WHEN (pow(z.rz - c6.r1, 2) + pow(z.fz - c6.f1, 2) + pow(z.mz - c6.m1, 2)) < (pow(z.rz - c6.r0, 2) + pow(z.fz - c6.f0, 2) + pow(z.mz - c6.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c6),
c7 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c6.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c6.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c6.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c6.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c6.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c6.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c6.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c6.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c6.m2)) AS m2 FROM a7, c6),
a8 AS (SELECT z.*, CASE WHEN (pow(z.rz - c7.r2, 2) + pow(z.fz - c7.f2, 2) + pow(z.mz - c7.m2, 2)) < least((pow(z.rz - c7.r0, 2) + pow(z.fz - c7.f0, 2) + pow(z.mz - c7.m0, 2)), (pow(z.rz - c7.r1, 2) + pow(z.fz - c7.f1, 2) + pow(z.mz - c7.m1, 2))) THEN 2 WHEN (pow(z.rz - c7.r1, 2) + pow(z.fz - c7.f1, 2) + pow(z.mz - c7.m1, 2)) < (pow(z.rz - c7.r0, 2) + pow(z.fz - c7.f0, 2) + pow(z.mz - c7.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c7),
c8 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c7.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c7.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c7.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c7.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c7.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c7.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c7.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c7.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c7.m2)) AS m2 FROM a8, c7),
a9 AS (SELECT z.*, CASE WHEN (pow(z.rz - c8.r2, 2) + pow(z.fz - c8.f2, 2) + pow(z.mz - c8.m2, 2)) < least((pow(z.rz - c8.r0, 2) + pow(z.fz - c8.f0, 2) + pow(z.mz - c8.m0, 2)), (pow(z.rz - c8.r1, 2) + pow(z.fz - c8.f1, 2) + pow(z.mz - c8.m1, 2))) THEN 2 WHEN (pow(z.rz - c8.r1, 2) + pow(z.fz - c8.f1, 2) + pow(z.mz - c8.m1, 2)) < (pow(z.rz - c8.r0, 2) + pow(z.fz - c8.f0, 2) + pow(z.mz - c8.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c8),
c9 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c8.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c8.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c8.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c8.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c8.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c8.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c8.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c8.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c8.m2)) AS m2 FROM a9, c8),
a10 AS (SELECT z.*, CASE WHEN (pow(z.rz - c9.r2, 2) + pow(z.fz - c9.f2, 2) + pow(z.mz - c9.m2, 2)) < least((pow(z.rz - c9.r0, 2) + pow(z.fz - c9.f0, 2) + pow(z.mz - c9.m0, 2)), (pow(z.rz - c9.r1, 2) + pow(z.fz - c9.f1, 2) + pow(z.mz - c9.m1, 2))) THEN 2 WHEN (pow(z.rz - c9.r1, 2) + pow(z.fz - c9.f1, 2) + pow(z.mz - c9.m1, 2)) < (pow(z.rz - c9.r0, 2) + pow(z.fz - c9.f0, 2) + pow(z.mz - c9.m0, 2)) THEN 1 ELSE 0 END AS j FROM z, c9),
c10 AS (SELECT coalesce(round(avg(rz) FILTER (WHERE j = 0), 9), max(c9.r0)) AS r0, coalesce(round(avg(fz) FILTER (WHERE j = 0), 9), max(c9.f0)) AS f0, coalesce(round(avg(mz) FILTER (WHERE j = 0), 9), max(c9.m0)) AS m0, coalesce(round(avg(rz) FILTER (WHERE j = 1), 9), max(c9.r1)) AS r1, coalesce(round(avg(fz) FILTER (WHERE j = 1), 9), max(c9.f1)) AS f1, coalesce(round(avg(mz) FILTER (WHERE j = 1), 9), max(c9.m1)) AS m1, coalesce(round(avg(rz) FILTER (WHERE j = 2), 9), max(c9.r2)) AS r2, coalesce(round(avg(fz) FILTER (WHERE j = 2), 9), max(c9.f2)) AS f2, coalesce(round(avg(mz) FILTER (WHERE j = 2), 9), max(c9.m2)) AS m2 FROM a10, c9),
seg AS (SELECT z.CustomerId, CAST(CASE WHEN (pow(z.rz - c10.r2, 2) + pow(z.fz - c10.f2, 2) + pow(z.mz - c10.m2, 2)) < least((pow(z.rz - c10.r0, 2) + pow(z.fz - c10.f0, 2) + pow(z.mz - c10.m0, 2)), (pow(z.rz - c10.r1, 2) + pow(z.fz - c10.f1, 2) + pow(z.mz - c10.m1, 2))) THEN 2 WHEN (pow(z.rz - c10.r1, 2) + pow(z.fz - c10.f1, 2) + pow(z.mz - c10.m1, 2)) < (pow(z.rz - c10.r0, 2) + pow(z.fz - c10.f0, 2) + pow(z.mz - c10.m0, 2)) THEN 1 ELSE 0 END AS INTEGER) AS cluster FROM z, c10),
prof AS (SELECT seg.cluster, CAST(count(*) AS BIGINT) AS customers, avg(r.recency) AS mean_recency,
                avg(r.frequency) AS mean_frequency, avg(r.monetary) AS mean_monetary
         FROM seg JOIN r USING (CustomerId) GROUP BY seg.cluster),
hr AS (SELECT cluster FROM prof ORDER BY mean_recency DESC, mean_frequency, mean_monetary, cluster LIMIT 1),
lab AS (SELECT r.CustomerId, r.recency, r.frequency, r.monetary, seg.cluster,
               CASE WHEN seg.cluster IS NULL THEN NULL ELSE CAST(seg.cluster = (SELECT cluster FROM hr) AS INTEGER) END AS is_high_risk
        FROM r LEFT JOIN seg USING (CustomerId))
SELECT CustomerId, recency, frequency, monetary, cluster, is_high_risk FROM lab
