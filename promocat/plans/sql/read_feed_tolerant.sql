-- cordillera rows with the requested fields as text; promo_code is absent.
SELECT record_id, CAST(title AS VARCHAR) AS title, CAST(discount_cap AS VARCHAR) AS discount_cap,
       CAST(card_type AS VARCHAR) AS card_type, CAST(NULL AS VARCHAR) AS promo_code
FROM feed_records WHERE source = 'cordillera'
