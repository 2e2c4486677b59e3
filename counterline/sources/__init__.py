"""Reading the shop tables and logs, and writing snapshots, reports and exports."""
