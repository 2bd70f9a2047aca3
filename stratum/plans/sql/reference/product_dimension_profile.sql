SELECT category_code, count(*)::BIGINT AS products, count(weight_g)::BIGINT AS with_weight, avg(weight_g) AS avg_weight_g,
  min(weight_g) AS min_weight_g, max(weight_g) AS max_weight_g, count(length_cm * width_cm * height_cm)::BIGINT AS with_volume,
  avg(length_cm * width_cm * height_cm) AS avg_volume_cm3 FROM dim_product GROUP BY 1
