SELECT row_id, outlet_id, outlet_type, outlet_size,
    CASE
        WHEN coalesce(outlet_type, '') NOT IN ('Hotel', 'Grocery', 'SMMT', 'Pharmacy', 'Kiosk', 'Bakery', 'Eatery')
            THEN 'outlet_type_unknown_value'
        WHEN coalesce(outlet_size, '') NOT IN ('Small', 'Medium', 'Large', 'Extra Large')
            THEN 'outlet_size_unknown_value'
    END AS failure_reason
FROM cleaned_outlet_labels
