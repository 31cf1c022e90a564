-- Snapshot store after rerunning 2026-02-10 with no offers: that date is gone, the rest unchanged.
SELECT snapshot_date, run_id, offer_id, restaurant_id, bank_id, card_type_id, location_id, valid_days,
       discount_pct, discount_cap
FROM offer_snapshots WHERE snapshot_date <> DATE '2026-02-10'
