-- uses: heatmap_zoom_levels
SELECT lat_cell, lon_cell, total_crimes AS crimes FROM heatmap_zoom_levels WHERE decimals = 3
