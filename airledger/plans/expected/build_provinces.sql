FROM {{gazetteer_provinces}}
