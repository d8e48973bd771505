SELECT log_date, is_start, doc ->> '$.common.mid' AS mid, doc ->> '$.common.uid' AS uid, doc ->> '$.common.ar' AS ar,
    doc ->> '$.common.ch' AS ch, doc ->> '$.common.vc' AS vc, ts, epoch_ms(ts)::DATE AS dt,
    strftime(epoch_ms(ts), '%H') AS hr
FROM logs WHERE doc IS NOT NULL
