SELECT * FROM fragments
