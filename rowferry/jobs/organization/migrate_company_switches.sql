SELECT id,
    coalesce(rule_type IN ('sale', 'sale_purchase'), false) AS generate_sales,
    coalesce(rule_type IN ('purchase', 'sale_purchase'), false) AS generate_purchases,
    coalesce(rule_type = 'invoice_and_refund', false) AS generate_bills,
    if(auto_validation AND rule_type IN ('sale', 'purchase', 'sale_purchase'), 'posted', 'draft') AS document_state,
    if(allow_self_unassign, 'unassign', 'switch') AS unavailability,
    3 AS display_year,
    coalesce(if(manufacturing_period = 'month', period_to_display, NULL), 12) AS display_month,
    coalesce(if(manufacturing_period = 'week', period_to_display, NULL), 12) AS display_week,
    coalesce(if(manufacturing_period = 'day', period_to_display, NULL), 30) AS display_day
FROM companies
