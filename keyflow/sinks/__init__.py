"""Writers: CSV folders, key-laid-out tables, labelled outputs and keyed upserts."""
