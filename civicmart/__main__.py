from civicmart.cli import main

raise SystemExit(main())
