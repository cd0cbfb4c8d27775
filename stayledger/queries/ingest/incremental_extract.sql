SELECT * FROM stay_updates WHERE last_updated > DATE '2026-05-28'
