FROM {{run_summary}}
