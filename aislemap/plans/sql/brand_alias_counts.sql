-- uses: brand_product_counts, brand_aliases
SELECT * FROM brand_product_counts JOIN brand_aliases USING (brand_id)
