SELECT * FROM merged_hotspots
