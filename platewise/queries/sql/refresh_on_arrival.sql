SELECT * FROM {{rebuild_warehouse}}
