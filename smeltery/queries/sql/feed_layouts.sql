SELECT * FROM (VALUES
    ('crm_cust_info', 1, ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
    ('crm_prd_info', 2, ['bigint', 'text', 'text', 'int', 'text', 'moment', 'moment']),
    ('crm_sales_details', 3, ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('erp_cust_az12', 4, ['text', 'date', 'text']),
    ('erp_loc_a101', 5, ['text', 'text']),
    ('erp_px_cat_g1v2', 6, ['text', 'text', 'text', 'text'])
) AS layouts(feed, load_order, kinds)
