SELECT mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM actives
