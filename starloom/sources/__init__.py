"""Reading raw extracts, snapshots, documents and workbooks; writing warehouse tables."""
