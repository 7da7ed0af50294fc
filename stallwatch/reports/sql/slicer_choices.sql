-- The choices of the category slicer under which each seller shows; null stands for no filter.
SELECT product_category_en AS category_en, seller_id FROM tiered_facts
UNION
SELECT NULL, seller_id FROM mart_seller_risk
