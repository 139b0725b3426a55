from skytab.cli import main

raise SystemExit(main())
