"""Jobs: end-to-end plans over folders of tables, composed from the operators."""
